-- Terms that the statements in this folder share. DuckDB evaluates only those that one uses.
WITH
-- Malformed UTF-8 is cut into characters and broken-off beginnings of characters.
messages AS (
    SELECT * EXCLUDE (texts), texts[1] AS sender, texts[2] AS body
    FROM (
        SELECT topic, partition_no, msg_offset, arrived_at,
            time_bucket(INTERVAL 5 SECOND, arrived_at) AS batch_start,
            list_transform([msg_key, msg_value], lambda raw: coalesce(
                try(decode(raw)),
                array_to_string(list_transform(
                    regexp_extract_all(hex(raw),
                        '(?:C[2-9A-F]|D.)[89AB].'
                        || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                        || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
                    lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')
            )) AS texts
        FROM trip_messages
    )
),
topic_lines AS (
    SELECT * EXCLUDE (body, pieces), unnest(pieces) AS line_text,
        generate_subscripts(pieces, 1)::INT AS line_no
    FROM (
        SELECT *, string_split(rtrim(body, chr(10)), chr(10)) AS pieces
        FROM messages
        WHERE body = '' OR rtrim(body, chr(10)) <> ''
    )
),
repairs AS (
    SELECT line_text,
        CASE WHEN len(words) = 19 AND NOT contains(plain, ',')
            THEN array_to_string(
                [words[1], words[2] || ' ' || words[3], words[4] || ' ' || words[5]] || words[6:], ',')
            ELSE plain
        END AS repaired_text
    FROM (
        SELECT DISTINCT line_text, replace(replace(line_text, '"', ''), ';', ',') AS plain,
            string_split(plain, ' ') AS words
        FROM topic_lines
    )
),
file_fields AS (
    SELECT *, string_split(rtrim(line_text, ','), ',') AS fields,
        list_transform(fields, lambda field: lower(trim(field, ' '))) AS names,
        list_transform([
            'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
            'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
            'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount'
        ], lambda name: list_position(names, name)) AS places,
        list_count(places) = 17 AS is_name_line
    FROM trip_file_lines
),
reordered_file_lines AS (
    SELECT line.file_name, line.line_no,
        array_to_string(list_select(line.fields, coalesce(layout.places, range(1, 18))), ',') AS line_text
    FROM file_fields AS line
    LEFT JOIN (FROM file_fields WHERE line_no = 1 AND is_name_line) AS layout USING (file_name)
    WHERE NOT line.is_name_line AND len(line.fields) = coalesce(len(layout.fields), 17)
),
-- What each text that is ever parsed turns out to be.
verdicts AS (
    SELECT line_text, fields,
        ints[1] AS vendorid, fields[2] AS tpep_pickup_datetime, fields[3] AS tpep_dropoff_datetime,
        ints[4] AS passenger_count, doubles[5] AS trip_distance, ints[6] AS ratecodeid,
        fields[7] AS store_and_fwd_flag, ints[8] AS pulocationid, ints[9] AS dolocationid,
        ints[10] AS payment_type, doubles[11] AS fare_amount, doubles[12] AS extra,
        doubles[13] AS mta_tax, doubles[14] AS tip_amount, doubles[15] AS tolls_amount,
        doubles[16] AS improvement_surcharge, doubles[17] AS total_amount,
        CASE WHEN len(fields) <> 17 OR fields[5] = 'trip_distance' THEN NULL
            WHEN vendorid IS NULL THEN 'vendorid'
            WHEN passenger_count IS NULL THEN 'passenger_count'
            WHEN trip_distance IS NULL THEN 'trip_distance'
            WHEN ratecodeid IS NULL THEN 'ratecodeid'
            WHEN pulocationid IS NULL THEN 'pulocationid'
            WHEN dolocationid IS NULL THEN 'dolocationid'
            WHEN payment_type IS NULL THEN 'payment_type'
            WHEN fare_amount IS NULL THEN 'fare_amount'
            WHEN extra IS NULL THEN 'extra'
            WHEN mta_tax IS NULL THEN 'mta_tax'
            WHEN tip_amount IS NULL THEN 'tip_amount'
            WHEN tolls_amount IS NULL THEN 'tolls_amount'
            WHEN improvement_surcharge IS NULL THEN 'improvement_surcharge'
            WHEN total_amount IS NULL THEN 'total_amount'
        END AS bad_column,
        CASE WHEN fields[5] = 'trip_distance' THEN 'header'
            WHEN len(fields) <> 17 THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_number'
            ELSE 'trip'
        END AS kind
    FROM (
        SELECT *,
            list_transform(fields, lambda field:
                CASE WHEN regexp_full_match(field, '[+-]?\d+') THEN try_cast(field AS INT) END) AS ints,
            list_transform(fields, lambda field: try_cast(regexp_extract(field,
                '^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity))[\s\v]*$', 1
            ) AS DOUBLE)) AS doubles
        FROM (
            SELECT line_text,
                CASE WHEN regexp_full_match(line_text, ',+') THEN []
                    ELSE string_split(rtrim(line_text, ','), ',')
                END AS fields
            FROM (
                SELECT line_text FROM topic_lines
                UNION SELECT repaired_text FROM repairs
                UNION SELECT line_text FROM trip_file_lines
                UNION SELECT line_text FROM reordered_file_lines
            )
        )
    )
),
trips_by_text AS (SELECT * EXCLUDE (fields, bad_column, kind) FROM verdicts WHERE kind = 'trip'),
feed_lines AS (FROM topic_lines JOIN verdicts USING (line_text) WHERE topic = 'yellow'),
file_lines AS (FROM trip_file_lines JOIN verdicts USING (line_text)),
all_trips AS NOT MATERIALIZED (
    SELECT * EXCLUDE (times), times[1] AS pickup_time,
        date_trunc('hour', times[1]) AS pickup_hour, times[1]::DATE AS pickup_day,
        date_diff('second', times[1], times[2]) AS duration,
        isfinite(trip_distance) AND isfinite(fare_amount) AND isfinite(extra) AND isfinite(mta_tax)
            AND isfinite(tip_amount) AND isfinite(tolls_amount) AND isfinite(improvement_surcharge)
            AND isfinite(total_amount) AS is_finite
    FROM (
        SELECT *,
            list_transform([tpep_pickup_datetime, tpep_dropoff_datetime], lambda text:
                CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND text >= '0001'
                    THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
                END) AS times
        FROM (
            SELECT 'archive' AS origin, * FROM trip_archive
            UNION ALL BY NAME SELECT 'feed' AS origin, * FROM feed_lines WHERE kind = 'trip'
            UNION ALL BY NAME
            SELECT 'files' AS origin, * EXCLUDE (line_no) FROM file_lines WHERE kind = 'trip'
        )
    )
),
archived AS (FROM all_trips WHERE origin = 'archive'),
streamed AS (FROM all_trips WHERE origin = 'feed'),
exported AS (FROM all_trips WHERE origin = 'files'),
usable_archived AS (FROM archived WHERE pickup_time IS NOT NULL AND is_finite),
usable_streamed AS (FROM streamed WHERE pickup_time IS NOT NULL AND is_finite),
-- Each trip once per serving cube, with only the columns that the cube sums.
cube_facts AS NOT MATERIALIZED (
    SELECT *, 'payment' AS cube_name, payment_type AS dim_code,
        passenger_count AS passengers, NULL::DOUBLE AS miles
    FROM all_trips
    UNION ALL
    SELECT *, 'location', pulocationid, NULL, trip_distance FROM all_trips
),
-- Every measure of every valid cube in cube_specs.
configured_measures AS (
    WITH specs AS (
        SELECT cube_name, time_grain, coalesce(dimension_list, []) AS dimensions, measure_list,
            ['vendorid', 'passenger_count', 'ratecodeid', 'pulocationid', 'dolocationid', 'payment_type']
                AS int_names,
            int_names || ['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
                'tolls_amount', 'improvement_surcharge', 'total_amount'] AS number_names
        FROM cube_specs
    ),
    measures AS (
        SELECT DISTINCT cube_name, time_grain, measure.agg,
            list_transform(dimensions, lambda name: list_position(int_names, name)) AS dimension_places,
            CASE WHEN measure.agg <> 'count' THEN list_position(number_names, measure.field_name) END AS place,
            CASE WHEN measure.agg = 'count' THEN 'count'
                ELSE measure.agg || '(' || measure.field_name || ')'
            END AS measure_name
        FROM (
            SELECT *, unnest(measure_list) AS measure
            FROM specs
            WHERE coalesce(time_grain, 'day') IN ('second', 'minute', 'hour', 'day')
                AND len(list_filter(dimensions, lambda name: list_contains(int_names, name))) = len(dimensions)
                AND len(list_filter(measure_list, lambda m: m.agg = 'count'
                    OR m.agg IN ('sum', 'avg', 'min', 'max') AND list_contains(number_names, m.field_name)
                )) = len(measure_list)
        )
    ),
    trips AS (
        SELECT origin, pickup_time,
            [vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type] AS ints,
            ints::DOUBLE[] || [trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, total_amount] AS numbers,
            unnest((SELECT list(measures) FROM measures), max_depth := 2)
        FROM all_trips
        WHERE pickup_time IS NOT NULL AND is_finite
    )
    SELECT origin, cube_name, date_trunc(time_grain, pickup_time) AS period_start,
        coalesce(array_to_string(list_select(ints, dimension_places), ','), '') AS coords, measure_name,
        CASE agg WHEN 'count' THEN count(*) WHEN 'sum' THEN sum(numbers[place])
            WHEN 'avg' THEN avg(numbers[place]) WHEN 'min' THEN min(numbers[place])
            ELSE max(numbers[place])
        END AS measure_value
    FROM trips
    GROUP BY 1, 2, 3, 4, 5, agg
)
