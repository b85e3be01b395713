SELECT pickup_day,
    CASE grouping(district, pulocationid) WHEN 0 THEN 'zone' WHEN 1 THEN 'district' ELSE 'city' END
        AS area_level,
    district, pulocationid, zone_name, count(*) AS n_trips, sum(trip_distance) AS sum_trip_distance,
    avg(total_amount) AS avg_total_amount
FROM usable_archived LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY pickup_day, ROLLUP (district, (pulocationid, zone_name))
