SELECT if(year(moment) > 0, moment, NULL) AS pickup_time, payment_type, ratecodeid, count(*) AS n_trips,
    count(DISTINCT text) AS n_spellings, avg(total_amount) AS avg_total_amount,
    sum(passenger_count)::BIGINT AS sum_passenger_count
FROM (
    SELECT *, tpep_pickup_datetime AS text,
        CASE regexp_replace(text, '\d', '9', 'g')
            WHEN '9999-99-99 99:99:99' THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
            WHEN '9999-99-99T99:99:99' THEN try_strptime(text, '%Y-%m-%dT%H:%M:%S')
            WHEN '99/99/9999 99:99:99' THEN try_strptime(text, '%m/%d/%Y %H:%M:%S')
            WHEN '9999-99-99 99:99:99.999' THEN try_strptime(text[:19], '%Y-%m-%d %H:%M:%S')
        END AS moment
    FROM trip_archive
)
GROUP BY ALL
