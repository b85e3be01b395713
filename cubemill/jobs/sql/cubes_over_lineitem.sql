SELECT 'status' AS cube_name, l_shipdate::DATE AS period_start, l_returnflag, l_linestatus,
    NULL::BIGINT AS l_suppkey, count(*) AS n_rows, sum(l_quantity) AS sum_quantity,
    avg(l_extendedprice) AS avg_extendedprice
FROM lineitem
GROUP BY 2, 3, 4
UNION ALL
SELECT 'supplier', date_trunc('month', l_shipdate)::DATE, NULL, NULL, l_suppkey, count(*),
    sum(l_quantity), avg(l_extendedprice)
FROM lineitem
GROUP BY 2, 5
