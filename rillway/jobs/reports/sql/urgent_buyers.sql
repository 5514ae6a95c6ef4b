-- Per market segment, the customers who placed an urgent order in a year.
-- A semi-join can't split a hot key on its inner side, so that side is made distinct first.
WITH urgent AS (
    SELECT DISTINCT o_custkey
    FROM orders
    WHERE o_orderpriority LIKE '%URGENT'
      AND o_orderdate >= make_date(:year, 1, 1) AND o_orderdate < make_date(:year + 1, 1, 1)
)
SELECT c_mktsegment, count(*) AS customers
FROM customer
WHERE EXISTS (SELECT 1 FROM urgent WHERE o_custkey = c_custkey)
GROUP BY c_mktsegment
