SELECT pickup_day, district,
    row_number() OVER (PARTITION BY pickup_day, district ORDER BY count(*) DESC, pulocationid)::INT
        AS zone_rank,
    pulocationid, zone_name, count(*) AS n_trips, sum(total_amount) AS revenue
FROM usable_streamed LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY pickup_day, district, pulocationid, zone_name
QUALIFY zone_rank <= 3
