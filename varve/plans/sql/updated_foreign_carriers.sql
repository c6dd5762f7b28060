-- uses: landed_foreign_carriers
-- The landed edition, or the stored one if no record has landed.
SELECT * FROM landed_foreign_carriers
UNION ALL BY NAME
SELECT * FROM carriers_foreign WHERE NOT EXISTS (FROM landed_foreign_carriers)
