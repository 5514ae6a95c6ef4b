-- Revenue per year and brand of one month's orders, from lines supplied across borders: the first 100 groups.
SELECT row_number() OVER (ORDER BY order_year, revenue_cents DESC, brand NULLS LAST) AS place, *
FROM (
    SELECT year(o_orderdate) AS order_year, p_brand AS brand, sum(l_cents) AS revenue_cents
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN lineitem ON l_orderkey = o_orderkey
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN part ON p_partkey = l_partkey
    WHERE month(o_orderdate) = :month AND c_nationkey <> s_nationkey AND l_cents IS NOT NULL
    GROUP BY ALL
    ORDER BY order_year, revenue_cents DESC, brand NULLS LAST
    LIMIT 100
)
