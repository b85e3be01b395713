WITH numbers AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag))::DOUBLE
        FROM trip_archive
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
),
texts AS (
    UNPIVOT (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag FROM trip_archive)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
profiles AS (
    SELECT column_name, count(*) AS n_rows, count(DISTINCT value) AS n_distinct,
        count(*) FILTER (NOT isfinite(value)) AS n_unusable,
        min(value) FILTER (isfinite(value)) AS min_value,
        max(value) FILTER (isfinite(value)) AS max_value, NULL::INT AS max_length
    FROM numbers
    GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*), count(DISTINCT value),
        count(*) FILTER (CASE column_name
            WHEN 'store_and_fwd_flag' THEN value NOT IN ('Y', 'N')
            ELSE NOT regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') OR value < '0001'
                OR try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NULL
        END),
        NULL, NULL, max(length(value))::INT
    FROM texts
    GROUP BY column_name
)
SELECT column_name, coalesce(COLUMNS('^n_'), 0), min_value, max_value, max_length
FROM (SELECT column_name FROM (DESCRIBE trip_archive)) LEFT JOIN profiles USING (column_name)
