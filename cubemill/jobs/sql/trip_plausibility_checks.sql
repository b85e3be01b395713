SELECT pickup_day, vendorid, count(*) AS n_trips, count(*) FILTER (bad_time) AS n_bad_time,
    count(*) FILTER (bad_duration) AS n_bad_duration, count(*) FILTER (NOT is_finite) AS n_not_finite,
    count(*) FILTER (negative) AS n_negative, count(*) FILTER (mismatch) AS n_total_mismatch,
    count(*) FILTER (unknown_zone) AS n_unknown_zone,
    count(*) FILTER (is_finite AND NOT (bad_time OR bad_duration OR negative OR mismatch OR unknown_zone))
        AS n_passed
FROM (
    SELECT *, duration IS NULL AS bad_time, coalesce(duration <= 0, false) AS bad_duration,
        is_finite AND least(trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, total_amount) < 0 AS negative,
        is_finite AND abs(total_amount
            - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge)
        ) > 0.005 AS mismatch,
        pulocationid NOT IN (SELECT locationid FROM taxi_zones)
            OR dolocationid NOT IN (SELECT locationid FROM taxi_zones) AS unknown_zone
    FROM archived
)
GROUP BY ALL
