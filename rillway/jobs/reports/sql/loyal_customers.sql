-- The customers who ordered both in a year and in the one before.
SELECT DISTINCT o_custkey FROM orders
WHERE o_orderdate >= make_date(:year, 1, 1) AND o_orderdate < make_date(:year + 1, 1, 1) AND o_custkey IS NOT NULL
INTERSECT
SELECT DISTINCT o_custkey FROM orders
WHERE o_orderdate >= make_date(:year - 1, 1, 1) AND o_orderdate < make_date(:year, 1, 1)
