SELECT sender, kind, bad_column, count(*) AS n_lines FROM feed_lines GROUP BY ALL
