-- uses: flights_fact
SELECT * FROM flights_fact
