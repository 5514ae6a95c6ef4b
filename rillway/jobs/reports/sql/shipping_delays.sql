-- Per order priority, how long the lines took that were shipped after their order's date.
SELECT o_orderpriority,
       count_if(datediff(l_shipdate, o_orderdate) <= 30) AS within_30_days,
       count_if(datediff(l_shipdate, o_orderdate) BETWEEN 31 AND 120) AS within_120_days,
       count_if(datediff(l_shipdate, o_orderdate) > 120) AS later
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey AND l_shipdate > o_orderdate
GROUP BY o_orderpriority
