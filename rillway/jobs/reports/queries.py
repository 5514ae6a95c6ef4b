"""Report queries over a data directory containing the star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.reports.suite import run_named_report, write_report
from rillway.plans.lineage import new_temp_path
from rillway.sources.tables import load_table

_PRICED_LINES_SQL = """
SELECT *, try_cast(round(l_extendedprice * 100) AS BIGINT) AS cents FROM lineitem WHERE isfinite(l_extendedprice)
"""


def _report(
    spark: SparkSession, data_dir: str, name: str, *dimensions: str
) -> DataFrame:
    return run_named_report(
        name,
        {
            table: load_table(spark, data_dir, table)
            for table in ("lineitem", *dimensions)
        },
    )


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write December cross-border revenue by year and brand to CSV and read it back."""
    result = _report(
        spark, data_dir, "brand_revenue", "orders", "customer", "supplier", "part"
    )
    return write_report(result, new_temp_path(spark, "brand_revenue"))


BRAND_REVENUE_SQL = f"""
SELECT (row_number() OVER (ORDER BY order_year, revenue_cents DESC, brand NULLS LAST))::INT AS place, *
FROM (
    SELECT year(o_orderdate)::INT AS order_year, p_brand AS brand, sum(cents)::BIGINT AS revenue_cents
    FROM ({_PRICED_LINES_SQL})
    JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN supplier ON s_suppkey = l_suppkey JOIN part ON p_partkey = l_partkey
    WHERE month(o_orderdate) = 12 AND c_nationkey <> s_nationkey
    GROUP BY ALL
)
QUALIFY place <= 100
"""


def high_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose returns to a supplier in 2000 exceed its per-customer average by more than 20%."""
    return _report(spark, data_dir, "high_returners", "orders", "customer")


HIGH_RETURNERS_SQL = f"""
SELECT l_suppkey, c_custkey, c_name, returned_cents
FROM (
    SELECT l_suppkey, o_custkey, sum(cents)::BIGINT AS returned_cents
    FROM ({_PRICED_LINES_SQL}) JOIN orders ON o_orderkey = l_orderkey
    WHERE l_returnflag = 'R' AND year(l_shipdate) = 2000 AND l_suppkey IS NOT NULL AND o_custkey IS NOT NULL
    GROUP BY l_suppkey, o_custkey
    QUALIFY returned_cents > 1.2 * avg(returned_cents) OVER (PARTITION BY l_suppkey)
)
JOIN customer ON c_custkey = o_custkey
"""


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize multi-supplier orders shipped in spring 2001 with no returns, by order priority."""
    return _report(spark, data_dir, "split_orders", "orders")


SPLIT_ORDERS_SQL = """
SELECT o_orderpriority, count(DISTINCT o_orderkey) AS order_count, count(*) AS line_count,
       sum(coalesce(try_cast(round(l_extendedprice * 100) AS BIGINT), 0))::BIGINT AS revenue_cents
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE l_shipdate::DATE BETWEEN DATE '2001-04-01' AND DATE '2001-04-01' + 60
  AND o_orderkey IN (SELECT l_orderkey FROM lineitem GROUP BY ALL HAVING count(DISTINCT l_suppkey) >= 2)
  AND o_orderkey NOT IN (SELECT l_orderkey FROM lineitem WHERE l_returnflag = 'R')
GROUP BY ALL
"""


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the ratio of discounted to gross revenue by type and brand, ranked within each parent group."""
    return _report(spark, data_dir, "margin_rollup", "part")


MARGIN_ROLLUP_SQL = """
SELECT *, (rank() OVER (PARTITION BY hierarchy, if(hierarchy = 0, p_type, NULL) ORDER BY round(margin, 9)))::INT
              AS rank_in_parent
FROM (
    SELECT (grouping(p_type) + grouping(p_brand))::INT AS hierarchy, p_type, p_brand,
           sum(l_extendedprice * (1 - l_discount)) / sum(l_extendedprice) AS margin
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE isfinite(l_extendedprice) AND l_extendedprice > 0 AND isfinite(l_discount)
    GROUP BY ROLLUP (p_type, p_brand)
    HAVING count(*) > 0
)
"""


def running_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a product's cumulative web revenue exceeds its cumulative store revenue."""
    return _report(spark, data_dir, "running_channels")


RUNNING_CHANNELS_SQL = f"""
SELECT DISTINCT l_partkey, l_shipdate::DATE AS ship_day,
       (sum(cents) FILTER (l_linestatus = 'O') OVER so_far)::BIGINT AS web_cents,
       (sum(cents) FILTER (l_linestatus = 'F') OVER so_far)::BIGINT AS store_cents
FROM ({_PRICED_LINES_SQL})
WHERE l_linestatus IN ('O', 'F') AND l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
WINDOW so_far AS (PARTITION BY l_partkey ORDER BY l_shipdate::DATE)
QUALIFY web_cents > store_cents
"""


def quarter_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters in which a supplier's revenue deviates from its quarterly mean by more than 10%."""
    return _report(spark, data_dir, "quarter_deviation")


QUARTER_DEVIATION_SQL = f"""
SELECT *, avg(revenue_cents) OVER supplier AS mean_cents, stddev_samp(revenue_cents) OVER supplier AS stddev_cents
FROM (
    SELECT l_suppkey, date_trunc('quarter', l_shipdate)::DATE AS quarter_start, sum(cents)::BIGINT AS revenue_cents
    FROM ({_PRICED_LINES_SQL})
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    GROUP BY ALL
)
WINDOW supplier AS (PARTITION BY l_suppkey)
QUALIFY mean_cents > 0 AND abs(revenue_cents - mean_cents) > mean_cents / 10
"""


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer-product pairs with purchases in one or both sales channels."""
    return _report(spark, data_dir, "channel_overlap", "orders")


CHANNEL_OVERLAP_SQL = """
WITH pairs AS (
    SELECT o_custkey, l_partkey, l_linestatus FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
), web AS (
    SELECT o_custkey, l_partkey FROM pairs WHERE l_linestatus = 'O'
), store AS (
    SELECT o_custkey, l_partkey FROM pairs WHERE l_linestatus = 'F'
)
SELECT (SELECT count(*) FROM (FROM web EXCEPT FROM store)) AS web_only,
       (SELECT count(*) FROM (FROM store EXCEPT FROM web)) AS store_only,
       (SELECT count(*) FROM (FROM web INTERSECT FROM store)) AS in_both,
       (SELECT count(*) FROM (FROM web UNION FROM store)) AS in_either
"""


def regional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nation's share of its region's revenue in 2000."""
    return _report(spark, data_dir, "regional_share", "supplier", "nation", "region")


REGIONAL_SHARE_SQL = f"""
SELECT *, revenue_cents / sum(revenue_cents) OVER (PARTITION BY region) AS share_of_region
FROM (
    SELECT r_name AS region, n_name AS nation, sum(cents)::BIGINT AS revenue_cents
    FROM ({_PRICED_LINES_SQL})
    JOIN supplier ON s_suppkey = l_suppkey JOIN nation ON n_nationkey = s_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE year(l_shipdate) = 2000
    GROUP BY ALL
)
"""


def loyal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who ordered in both 1999 and 2000."""
    return _report(spark, data_dir, "loyal_customers", "orders")


LOYAL_CUSTOMERS_SQL = """
SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL
GROUP BY ALL HAVING bool_or(year(o_orderdate) = 1999) AND bool_or(year(o_orderdate) = 2000)
"""


def lapsed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products shipped in 2000 but not in 2001."""
    return _report(spark, data_dir, "lapsed_products")


LAPSED_PRODUCTS_SQL = """
SELECT l_partkey FROM lineitem WHERE l_partkey IS NOT NULL
GROUP BY ALL HAVING bool_or(year(l_shipdate) = 2000) AND NOT bool_or(year(l_shipdate) = 2001)
"""


def overdrawn_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and suppliers with a negative account balance."""
    return _report(spark, data_dir, "overdrawn_partners", "customer", "supplier")


OVERDRAWN_PARTNERS_SQL = """
SELECT DISTINCT nation, name
FROM (
    SELECT c_nationkey AS nation, c_name AS name, c_acctbal AS balance FROM customer
    UNION ALL SELECT s_nationkey, s_name, s_acctbal FROM supplier
)
WHERE balance < 0
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's order counts for 1999 and 2000."""
    return _report(spark, data_dir, "year_over_year", "orders")


YEAR_OVER_YEAR_SQL = """
SELECT o_custkey, nullif(count(*) FILTER (year(o_orderdate) = 1999), 0) AS orders_before,
       nullif(count(*) FILTER (year(o_orderdate) = 2000), 0) AS orders_now
FROM orders
WHERE o_custkey IS NOT NULL AND year(o_orderdate) IN (1999, 2000)
GROUP BY ALL
"""


def urgent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with an urgent order in 2000, by market segment."""
    return _report(spark, data_dir, "urgent_buyers", "orders", "customer")


URGENT_BUYERS_SQL = """
SELECT c_mktsegment, count(DISTINCT c_custkey) AS customers
FROM customer JOIN orders ON o_custkey = c_custkey
WHERE ends_with(o_orderpriority, 'URGENT') AND year(o_orderdate) = 2000
GROUP BY ALL
"""


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no line items."""
    return _report(spark, data_dir, "unshipped_orders", "orders")


UNSHIPPED_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey
"""


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items shipped after their order date, by order priority and shipping delay bucket."""
    return _report(spark, data_dir, "shipping_delays", "orders")


SHIPPING_DELAYS_SQL = """
SELECT o_orderpriority, count(*) FILTER (days <= 30) AS within_30_days,
       count(*) FILTER (days BETWEEN 31 AND 120) AS within_120_days, count(*) FILTER (days > 120) AS later
FROM (SELECT *, l_shipdate::DATE - o_orderdate::DATE AS days FROM lineitem JOIN orders ON o_orderkey = l_orderkey)
WHERE l_shipdate > o_orderdate
GROUP BY ALL
"""


def bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line items whose quantity exceeds 1.5 times the product average, by brand."""
    return _report(spark, data_dir, "bulk_lines", "part")


BULK_LINES_SQL = """
SELECT p_brand, count(*) AS lines, sum(try_cast(round(l_extendedprice * 100) AS BIGINT))::BIGINT AS revenue_cents
FROM (FROM lineitem QUALIFY l_quantity > 1.5 * avg(l_quantity) OVER (PARTITION BY l_partkey))
JOIN part ON p_partkey = l_partkey
GROUP BY ALL
"""


def varied_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with at least eight distinct products."""
    return _report(spark, data_dir, "varied_baskets")


VARIED_BASKETS_SQL = """
SELECT *
FROM (SELECT l_orderkey, list_unique(list(l_partkey))::BIGINT AS products, count(*) AS lines FROM lineitem GROUP BY 1)
WHERE products >= 8
"""


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose web spending grew faster than their store spending from 1999 to 2000."""
    return _report(spark, data_dir, "channel_growth", "orders", "customer")


CHANNEL_GROWTH_SQL = f"""
WITH sums AS (
    SELECT o_custkey AS c_custkey, l_linestatus || year(o_orderdate) AS period, sum(cents) AS cents
    FROM ({_PRICED_LINES_SQL}) JOIN orders ON o_orderkey = l_orderkey
    GROUP BY ALL
)
SELECT c_custkey, c_name, w1.cents::BIGINT AS web_first, w2.cents::BIGINT AS web_second,
       s1.cents::BIGINT AS store_first, s2.cents::BIGINT AS store_second
FROM customer
JOIN sums w1 USING (c_custkey) JOIN sums w2 USING (c_custkey)
JOIN sums s1 USING (c_custkey) JOIN sums s2 USING (c_custkey)
WHERE (w1.period, w2.period, s1.period, s2.period) = ('O1999', 'O2000', 'F1999', 'F2000')
  AND w1.cents > 0 AND s1.cents > 0 AND w2.cents * s1.cents > s2.cents * w1.cents
"""


def returns_and_web_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize store returns from customers who also bought the product on the web, by product and supplier."""
    return _report(spark, data_dir, "returns_and_web_sales", "orders")


RETURNS_AND_WEB_SALES_SQL = """
WITH lines AS (FROM lineitem JOIN orders ON o_orderkey = l_orderkey WHERE isfinite(l_quantity))
SELECT l_partkey, store.l_suppkey, count(*) AS pairs, count(DISTINCT o_custkey) AS customers,
       sum(store.l_quantity) AS returned_quantity, sum(web.l_quantity) AS web_quantity
FROM lines store JOIN lines web USING (o_custkey, l_partkey)
WHERE store.l_linestatus = 'F' AND store.l_returnflag = 'R' AND store.l_suppkey IS NOT NULL AND web.l_linestatus = 'O'
GROUP BY ALL
"""
