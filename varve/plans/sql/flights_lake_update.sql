-- uses: flights_month_replace AS flight_legs, updated_airports AS airports
-- uses: updated_national_carriers AS carriers_national, updated_foreign_carriers AS carriers_foreign
-- uses: flights_wide
SELECT * FROM flights_wide
