SELECT *, count(*) AS n_copies FROM trip_archive GROUP BY ALL
