-- uses: landed_national_carriers
-- The landed edition, or the stored one if no record has landed.
SELECT * FROM landed_national_carriers
UNION ALL BY NAME
SELECT * FROM carriers_national WHERE NOT EXISTS (FROM landed_national_carriers)
