SELECT vendorid, snapshot_time, count(*) AS n_trips, sum(passenger_count)::BIGINT AS n_passengers
FROM (
    SELECT *, unnest(range(
        date_trunc('minute', pickup_time), pickup_time + to_seconds(duration), INTERVAL 1 MINUTE
    )) AS snapshot_time
    FROM usable_archived
    WHERE duration BETWEEN 1 AND 86400
)
WHERE snapshot_time >= pickup_time
GROUP BY ALL
