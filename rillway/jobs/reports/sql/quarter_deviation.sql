-- The quarters in which a supplier's revenue strays by more than a tenth from its mean over all quarters.
WITH quarterly AS (
    SELECT l_suppkey, trunc(l_shipdate, 'quarter') AS quarter_start, sum(l_cents) AS revenue_cents
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_cents IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *,
           avg(revenue_cents) OVER supplier AS mean_cents,
           stddev_samp(revenue_cents) OVER supplier AS stddev_cents,
           sum(CAST(revenue_cents AS decimal(20, 0))) OVER supplier AS all_cents,
           count(*) OVER supplier AS quarters
    FROM quarterly
    WINDOW supplier AS (PARTITION BY l_suppkey)
)
SELECT l_suppkey, quarter_start, revenue_cents, mean_cents, stddev_cents
FROM compared
WHERE all_cents > 0 AND abs(10BD * revenue_cents * quarters - 10 * all_cents) > all_cents
