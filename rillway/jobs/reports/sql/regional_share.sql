-- Each nation's revenue from its suppliers' lines of one year, and its share of its region's revenue.
WITH per_supplier AS (
    SELECT l_suppkey, sum(l_cents) AS cents
    FROM lineitem
    WHERE l_shipdate >= make_date(:year, 1, 1) AND l_shipdate < make_date(:year + 1, 1, 1) AND l_cents IS NOT NULL
    GROUP BY l_suppkey
)
SELECT r_name AS region, n_name AS nation, sum(cents) AS revenue_cents,
       try_divide(sum(cents), sum(sum(cents)) OVER (PARTITION BY r_name)) AS share_of_region
FROM per_supplier
JOIN supplier ON s_suppkey = l_suppkey
JOIN nation ON n_nationkey = s_nationkey
JOIN region ON r_regionkey = n_regionkey
GROUP BY r_name, n_name
