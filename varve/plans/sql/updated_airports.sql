-- uses: airports_bronze_load
-- The landed edition, or the stored one if no record has landed.
SELECT * FROM airports_bronze_load
UNION ALL BY NAME
SELECT * FROM airports WHERE NOT EXISTS (FROM airports_bronze_load)
