-- Lines shipped within 60 days from a date, of orders with several suppliers and no returns, per order priority.
-- One aggregation per order takes the place of joining each line to all others of its order.
WITH per_order AS (
    SELECT l_orderkey, count_if(in_period) AS lines, sum(if(in_period, coalesce(l_cents, 0), 0)) AS cents
    FROM (SELECT *, datediff(l_shipdate, :first_day) BETWEEN 0 AND 60 AS in_period FROM lineitem)
    GROUP BY l_orderkey
    HAVING lines > 0 AND min(l_suppkey) < max(l_suppkey) AND count_if(l_returnflag = 'R') = 0
)
SELECT o_orderpriority, count(*) AS order_count, sum(lines) AS line_count, sum(cents) AS revenue_cents
FROM per_order
JOIN orders ON o_orderkey = l_orderkey
GROUP BY o_orderpriority
