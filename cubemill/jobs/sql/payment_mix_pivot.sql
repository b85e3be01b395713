SELECT pickup_day, pulocationid, count(*) AS n_trips, count(*) FILTER (payment_type = 1) AS n_card,
    count(*) FILTER (payment_type = 2) AS n_cash, count(*) FILTER (payment_type = 3) AS n_no_charge,
    count(*) FILTER (payment_type = 4) AS n_dispute,
    n_trips - n_card - n_cash - n_no_charge - n_dispute AS n_other, n_card / n_trips AS card_share,
    sum(tip_amount) FILTER (payment_type = 1 AND fare_amount > 0)
        / sum(fare_amount) FILTER (payment_type = 1 AND fare_amount > 0) AS card_tip_rate
FROM usable_archived
GROUP BY pickup_day, pulocationid
