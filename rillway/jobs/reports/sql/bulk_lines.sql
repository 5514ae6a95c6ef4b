-- Per brand, the lines whose quantity is over one and a half times the mean quantity of their product.
-- Lines are totalled per product and quantity first, so that a best seller brings only a few rows to the window.
WITH per_quantity AS (
    SELECT l_partkey, l_quantity, count(*) AS lines, sum(l_cents) AS cents
    FROM lineitem
    WHERE l_quantity IS NOT NULL
    GROUP BY l_partkey, l_quantity
),
compared AS (
    SELECT *, sum(l_quantity * lines) OVER product / sum(lines) OVER product AS mean_quantity
    FROM per_quantity
    WINDOW product AS (PARTITION BY l_partkey)
),
bulk AS (
    SELECT lines, cents, (SELECT max(struct(p_brand)) FROM part WHERE p_partkey = l_partkey) AS product
    FROM compared
    WHERE l_quantity > 1.5 * mean_quantity
)
SELECT product.p_brand, sum(lines) AS lines, sum(cents) AS revenue_cents
FROM bulk
WHERE product IS NOT NULL
GROUP BY product.p_brand
