-- Customers who returned over 1.2 times as much to a supplier in one year as its returning customers did on average.
WITH returned AS (
    SELECT l_suppkey, o_custkey, sum(l_cents) AS returned_cents
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    WHERE l_returnflag = 'R'
      AND l_shipdate >= make_date(:year, 1, 1) AND l_shipdate < make_date(:year + 1, 1, 1)
      AND l_suppkey IS NOT NULL AND o_custkey IS NOT NULL AND l_cents IS NOT NULL
    GROUP BY ALL
),
per_supplier AS (
    -- Behind a shuffle of its own, so that Spark can split a hot supplier in the join below.
    SELECT /*+ REBALANCE */ l_suppkey, sum(CAST(returned_cents AS decimal(20, 0))) AS all_cents, count(*) AS customers
    FROM returned
    GROUP BY ALL
)
SELECT l_suppkey, c_custkey, c_name, returned_cents
FROM returned
JOIN per_supplier USING (l_suppkey)
JOIN customer ON c_custkey = o_custkey
WHERE 5BD * returned_cents * customers > 6 * all_cents
