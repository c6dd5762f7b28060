-- uses: flights_bronze_load AS flight_legs, airports_bronze_load AS airports
-- uses: landed_national_carriers AS carriers_national, landed_foreign_carriers AS carriers_foreign
-- uses: flights_wide
SELECT * FROM flights_wide
