-- The orders with at least a given number of different products.
SELECT l_orderkey, count(DISTINCT l_partkey) AS products, count(*) AS lines
FROM lineitem
GROUP BY l_orderkey
HAVING products >= :products
