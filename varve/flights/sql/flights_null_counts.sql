-- uses: flights_silver_load
WITH bronze AS (
    SELECT {'kind': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))}
    FROM flight_legs
), silver AS (
    SELECT {'kind': typeof(any_value(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))}
    FROM flights_silver_load
)
SELECT layer, column_name,
       MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'DATE': 'date', 'TIMESTAMP': 'timestamp_ntz'}[profile.kind]
           AS data_type,
       profile.total AS row_count, profile.total - profile.filled AS null_count, profile.filled AS non_null_count
FROM (
    SELECT 'bronze' AS layer, * FROM (UNPIVOT bronze ON COLUMNS(*) INTO NAME column_name VALUE profile)
    UNION ALL
    SELECT 'silver', * FROM (UNPIVOT silver ON COLUMNS(*) INTO NAME column_name VALUE profile)
)
