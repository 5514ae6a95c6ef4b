-- The days on which a product's cumulative web revenue (status O) is ahead of its cumulative store revenue (status F).
WITH daily AS (
    SELECT l_partkey, date(l_shipdate) AS ship_day,
           sum(l_cents) FILTER (WHERE l_linestatus = 'O') AS web,
           sum(l_cents) FILTER (WHERE l_linestatus = 'F') AS store
    FROM lineitem
    WHERE l_linestatus IN ('O', 'F') AND l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_cents IS NOT NULL
    GROUP BY ALL
),
cumulative AS (
    SELECT l_partkey, ship_day, sum(web) OVER so_far AS web_cents, sum(store) OVER so_far AS store_cents
    FROM daily
    WINDOW so_far AS (PARTITION BY l_partkey ORDER BY ship_day ROWS UNBOUNDED PRECEDING)
)
SELECT * FROM cumulative WHERE web_cents > store_cents
