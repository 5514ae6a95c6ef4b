-- Each customer's number of orders in a year beside that of the year before, also where one of them has none.
WITH yearly AS (
    SELECT o_custkey, year(o_orderdate) AS order_year, count(*) AS orders
    FROM orders
    WHERE o_custkey IS NOT NULL
      AND o_orderdate >= make_date(:year - 1, 1, 1) AND o_orderdate < make_date(:year + 1, 1, 1)
    GROUP BY ALL
)
SELECT o_custkey, earlier.orders AS orders_before, later.orders AS orders_now
FROM (SELECT * FROM yearly WHERE order_year = :year - 1) AS earlier
FULL JOIN (SELECT * FROM yearly WHERE order_year = :year) AS later USING (o_custkey)
