SELECT time_grain, date_trunc(time_grain, pickup_time) AS period_start, payment_type, ratecodeid,
    count(*) AS n_trips, avg(total_amount) AS avg_total_amount,
    sum(passenger_count)::BIGINT AS sum_passenger_count
FROM (SELECT *, unnest(['minute', 'hour', 'day', 'week', 'month']) AS time_grain FROM usable_archived)
GROUP BY ALL
