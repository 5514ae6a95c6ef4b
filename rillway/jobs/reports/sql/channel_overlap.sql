-- Customer and product pairs bought on the web (status O) only, in stores (status F) only, in both or in either.
SELECT count_if(NOT store) AS web_only, count_if(NOT web) AS store_only, count_if(web AND store) AS in_both,
       count(*) AS in_either
FROM (
    SELECT bool_or(l_linestatus = 'O') AS web, bool_or(l_linestatus = 'F') AS store
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    WHERE l_linestatus IN ('O', 'F') AND o_custkey IS NOT NULL AND l_partkey IS NOT NULL
    GROUP BY o_custkey, l_partkey
)
