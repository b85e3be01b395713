SELECT pickup_hour,
    row_number() OVER (PARTITION BY pickup_hour ORDER BY count(*) DESC, pulocationid)::INT AS zone_rank,
    pulocationid, count(*) AS n_trips, count(*) / sum(count(*)) OVER (PARTITION BY pickup_hour) AS trip_share,
    avg(total_amount) AS avg_total_amount
FROM usable_archived
GROUP BY pickup_hour, pulocationid
QUALIFY zone_rank <= 5
