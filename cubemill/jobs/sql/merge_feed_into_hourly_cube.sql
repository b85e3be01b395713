SELECT pickup_hour, pulocationid, ratecodeid, count(*) AS n_trips,
    sum(trip_distance) AS sum_trip_distance, avg(total_amount) AS avg_total_amount,
    CASE WHEN bool_and(origin = 'feed') THEN 'inserted' WHEN bool_and(origin = 'archive') THEN 'kept'
        ELSE 'updated'
    END AS merge_action
FROM (FROM usable_archived UNION ALL FROM usable_streamed)
GROUP BY ALL
