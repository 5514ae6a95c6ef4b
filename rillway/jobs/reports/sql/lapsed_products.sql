-- The products that were shipped in the year before a given one, but not in that year.
SELECT DISTINCT l_partkey FROM lineitem
WHERE l_shipdate >= make_date(:year - 1, 1, 1) AND l_shipdate < make_date(:year, 1, 1) AND l_partkey IS NOT NULL
EXCEPT
SELECT DISTINCT l_partkey FROM lineitem
WHERE l_shipdate >= make_date(:year, 1, 1) AND l_shipdate < make_date(:year + 1, 1, 1)
