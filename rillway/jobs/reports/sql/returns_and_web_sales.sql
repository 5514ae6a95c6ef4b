-- Per product and supplier, the returned store lines (status F, flag R) paired with every web line (status O) of the
-- same customer and product. Each side is totalled first, so the pairs are counted by multiplying and never listed.
WITH lines AS (
    SELECT o_custkey, l_partkey, l_suppkey, l_linestatus, l_returnflag, l_quantity
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    WHERE abs(l_quantity) < double('inf')
),
returned AS (
    SELECT o_custkey, l_partkey, l_suppkey, count(*) AS lines, sum(l_quantity) AS quantity
    FROM lines
    WHERE l_linestatus = 'F' AND l_returnflag = 'R' AND l_suppkey IS NOT NULL
    GROUP BY ALL
),
web AS (
    SELECT o_custkey, l_partkey, count(*) AS lines, sum(l_quantity) AS quantity
    FROM lines
    WHERE l_linestatus = 'O'
    GROUP BY ALL
)
SELECT l_partkey, l_suppkey, sum(returned.lines * web.lines) AS pairs, count(*) AS customers,
       sum(returned.quantity * web.lines) AS returned_quantity, sum(web.quantity * returned.lines) AS web_quantity
FROM returned
JOIN web USING (o_custkey, l_partkey)
GROUP BY l_partkey, l_suppkey
