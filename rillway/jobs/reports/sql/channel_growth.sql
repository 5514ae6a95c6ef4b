-- The customers whose web spending (status O) grew faster than their store spending (status F) after a given year.
-- The growths are compared by multiplying across, in decimals, so that neither rounding nor overflow decides.
WITH spending AS (
    SELECT o_custkey,
           sum(l_cents) FILTER (WHERE l_linestatus = 'O' AND year(o_orderdate) = :year) AS web_first,
           sum(l_cents) FILTER (WHERE l_linestatus = 'O' AND year(o_orderdate) > :year) AS web_second,
           sum(l_cents) FILTER (WHERE l_linestatus = 'F' AND year(o_orderdate) = :year) AS store_first,
           sum(l_cents) FILTER (WHERE l_linestatus = 'F' AND year(o_orderdate) > :year) AS store_second
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    WHERE l_linestatus IN ('O', 'F')
      AND o_orderdate >= make_date(:year, 1, 1) AND o_orderdate < make_date(:year + 2, 1, 1)
    GROUP BY o_custkey
)
SELECT c_custkey, c_name, web_first, web_second, store_first, store_second
FROM spending
JOIN customer ON c_custkey = o_custkey
WHERE web_first > 0 AND store_first > 0
  AND CAST(web_second AS decimal(19, 0)) * store_first > CAST(store_second AS decimal(19, 0)) * web_first
