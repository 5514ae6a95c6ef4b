"""Tests for each report on small, hand-verifiable inputs covering nulls, ties, non-finite prices and date bounds."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.types import DataType

from rillway.jobs.reports import queries
from rillway.jobs.reports.suite import SCHEMAS, run_named_report
from tests.comparing import assert_rows_equal
from tests.sessions import table

END_1998 = datetime(1998, 12, 31, 23, 59)
START_1999 = datetime(1999, 1, 1)
END_1999 = datetime(1999, 12, 31, 23, 59)
START_2000 = datetime(2000, 1, 1)
END_2000 = datetime(2000, 12, 31, 23, 59)
START_2001 = datetime(2001, 1, 1)
INVALID_PRICES = (None, math.nan, math.inf)


def line(order=1, price=1.0, **fields):
    return {
        "orderkey": order,
        "partkey": 1,
        "suppkey": 1,
        "extendedprice": price,
        "shipdate": START_2000,
        **fields,
    }


def make_orders(*customer_dates, **fields):
    """Build one order for each (customer key, order date) pair, with order keys starting at 1."""
    return [
        {"orderkey": n, "custkey": custkey, "orderdate": day, **fields}
        for n, (custkey, day) in enumerate(customer_dates, 1)
    ]


@pytest.fixture
def report(spark):
    """Return a function that runs a report on rows keyed by unprefixed column name. Omitted fields default to null."""

    def create_input_df(name, rows):
        fields = [
            column.partition("_")[2] for column in DataType.fromDDL(SCHEMAS[name]).names
        ]
        return table(
            spark, SCHEMAS[name], [tuple(map(row.get, fields)) for row in rows]
        )

    def run(name, lineitem=(), **other_tables):
        return run_named_report(
            name,
            {
                key: create_input_df(key, rows)
                for key, rows in {"lineitem": lineitem, **other_tables}.items()
            },
        )

    return run


def test_brand_revenue(report):
    result = report(
        "brand_revenue",
        [
            line(),
            line(partkey=2),
            line(suppkey=2),
            line(order=2),
            *[line(price=price) for price in INVALID_PRICES],
        ],
        orders=make_orders((1, END_2000), (1, START_2001)),
        customer=[{"custkey": 1, "nationkey": 1}],
        supplier=[{"suppkey": 1, "nationkey": 2}, {"suppkey": 2, "nationkey": 1}],
        part=[{"partkey": 1}, {"partkey": 2, "brand": "z"}],
    )
    assert_rows_equal(result, [(1, 2000, "z", 100), (2, 2000, None, 100)])


def test_high_returners_must_strictly_exceed_threshold(report):
    returns = [
        (1, 1, 1.2, START_2000),
        (2, 1, 0.8, END_2000),
        (1, 1, 9.0, START_2001),
        (1, 1, math.inf, END_2000),
    ]
    returns += [(1, 2, 1.21, END_2000), (2, 2, 0.79, END_2000), (2, 2, 9.0, END_1999)]
    lines = [
        line(order, price, suppkey=suppkey, shipdate=day, returnflag="R")
        for order, suppkey, price, day in returns
    ]
    result = report(
        "high_returners",
        lines,
        orders=make_orders((1, None), (2, None)),
        customer=[{"custkey": 1}],
    )
    assert_rows_equal(result, [(2, 1, None, 121)])


def test_split_orders(report):
    ship_dates = [
        datetime(2001, 3, 31),
        datetime(2001, 4, 1),
        datetime(2001, 5, 31, 23),
        datetime(2001, 6, 1),
    ]
    lines = [line(suppkey=n, shipdate=day) for n, day in enumerate(ship_dates)] + [
        line(price=math.nan, shipdate=ship_dates[1])
    ]
    lines += [line(2, shipdate=ship_dates[1]), line(2, suppkey=None)]
    lines += [line(3, shipdate=ship_dates[1]), line(3, suppkey=2, returnflag="R")]
    assert_rows_equal(
        report("split_orders", lines, orders=make_orders(*[(1, None)] * 3)),
        [(None, 1, 3, 200)],
    )


def test_margin_rollup_ranks_ties_equally_and_distinguishes_null_brands_from_subtotals(
    report,
):
    lines = [line(discount=0.5), line(partkey=2, discount=0.5)]
    lines += [line(discount=math.nan), line(price=math.inf, discount=0.0)]
    parts = [{"partkey": 1, "type": "t"}, {"partkey": 2, "type": "t", "brand": "b"}]
    groups = [(0, "t", None), (0, "t", "b"), (1, "t", None), (2, None, None)]
    assert_rows_equal(
        report("margin_rollup", lines, part=parts),
        [(*group, 0.5, 1) for group in groups],
    )


def test_running_channels(report):
    sales = [("O", 1.0, END_1999), ("F", 1.0, START_2000), ("O", 0.005, END_2000)]
    sales += [("F", math.nan, END_2000), ("O", 9.0, None)]
    lines = [
        line(price=price, linestatus=status, shipdate=day)
        for status, price, day in sales
    ]
    assert_rows_equal(
        report("running_channels", lines), [(1, date(2000, 12, 31), 101, 100)]
    )


def test_quarter_deviation_excludes_exactly_ten_percent(report):
    sales = [
        (1, 0.9, END_1999),
        (1, 1.1, START_2000),
        (2, 0.5, END_1999),
        (2, 1.5, START_2000),
        (2, None, END_2000),
    ]
    result = report(
        "quarter_deviation",
        [
            line(price=price, suppkey=suppkey, shipdate=day)
            for suppkey, price, day in sales
        ],
    )
    mean_and_stddev = 100.0, math.sqrt(5000)
    assert_rows_equal(
        result,
        [
            (2, date(1999, 10, 1), 50, *mean_and_stddev),
            (2, date(2000, 1, 1), 150, *mean_and_stddev),
        ],
    )


def test_channel_overlap(report):
    purchases = [
        (1, "O"),
        (1, "O"),
        (2, "F"),
        (3, "O"),
        (3, "F"),
        (4, "o"),
        (None, "O"),
        (5, "F"),
    ]
    lines = [line(partkey=part, linestatus=status) for part, status in purchases] + [
        line(2, linestatus="O")
    ]
    assert_rows_equal(
        report("channel_overlap", lines, orders=make_orders((1, None), (None, None))),
        [(1, 2, 1, 4)],
    )


def test_channel_growth_requires_all_four_totals_and_strictly_faster_growth(report):
    customer_dates = [
        (custkey, day) for custkey in (1, 2, 3) for day in (START_1999, END_2000)
    ] + [(2, START_2001), (1, END_1998)]
    web_prices = [1.0, 2.01, 1.0, 2.0, 1.0, 9.0, 9.0, 9.0]
    store_prices = [3.0, 6.0, 3.0, 6.0, 1.0, math.inf]
    lines = [
        line(order, price, linestatus="O") for order, price in enumerate(web_prices, 1)
    ]
    lines += [
        line(order, price, linestatus="F")
        for order, price in enumerate(store_prices, 1)
    ]
    result = report(
        "channel_growth",
        lines,
        orders=make_orders(*customer_dates),
        customer=[{"custkey": n} for n in (1, 2, 3)],
    )
    assert_rows_equal(result, [(1, None, 100, 201, 300, 600)])


def test_returns_join_to_every_web_line_of_same_customer(report):
    returned_lines = [
        line(order, quantity=n, linestatus="F", returnflag="R")
        for order, n in [(1, 1), (1, 2), (2, 4)]
    ]
    web_lines = [
        line(quantity=quantity, linestatus="O", suppkey=None)
        for quantity in (10, 20, 20, math.nan, None)
    ]
    result = report(
        "returns_and_web_sales",
        returned_lines + web_lines,
        orders=make_orders((1, None), (2, None)),
    )
    assert_rows_equal(result, [(1, 1, 6, 1, 9.0, 100.0)])


def test_regional_share(report):
    result = report(
        "regional_share",
        [
            line(),
            line(price=3.0, suppkey=2, shipdate=END_2000),
            line(shipdate=START_2001),
            line(shipdate=END_1999),
        ],
        supplier=[{"suppkey": n, "nationkey": n} for n in (1, 2)],
        nation=[{"nationkey": n, "name": f"n{n}", "regionkey": 1} for n in (1, 2)],
        region=[{"regionkey": 1, "name": "r"}],
    )
    assert_rows_equal(result, [("r", "n1", 100, 0.25), ("r", "n2", 300, 0.75)])


def test_year_filters_include_both_bounds_and_exclude_adjacent_dates(report):
    customer_dates = [
        (1, START_1999),
        (1, END_2000),
        (2, END_1998),
        (2, START_2000),
        (2, START_2000),
        (3, END_1999),
    ]
    orders = make_orders(
        *customer_dates,
        (3, START_2001),
        (None, END_1999),
        (None, END_2000),
        orderpriority="1-URGENT",
    )
    assert_rows_equal(report("loyal_customers", orders=orders), [(1,)])
    assert_rows_equal(
        report("year_over_year", orders=orders), [(1, 1, 1), (2, None, 2), (3, 1, None)]
    )
    assert_rows_equal(
        report(
            "urgent_buyers", orders=orders, customer=[{"custkey": n} for n in (1, 2, 3)]
        ),
        [(None, 2)],
    )
    shipments = [
        (1, START_2000),
        (2, END_2000),
        (2, START_2001),
        (3, END_1999),
        (None, END_2000),
    ]
    assert_rows_equal(
        report(
            "lapsed_products",
            [line(partkey=part, shipdate=day) for part, day in shipments],
        ),
        [(1,)],
    )


def test_overdrawn_partners_are_deduplicated(report):
    partners = [
        {"name": name, "acctbal": balance}
        for name, balance in [("both", -1.0), ("zero", 0.0), ("nan", math.nan)]
    ]
    assert_rows_equal(
        report("overdrawn_partners", customer=partners, supplier=partners),
        [(None, "both")],
    )


def test_unshipped_orders_and_shipping_delays(report):
    ship_dates = [
        START_2000,
        datetime(2000, 1, 31),
        datetime(2000, 2, 1),
        datetime(2000, 4, 30),
        datetime(2000, 5, 1),
        None,
    ]
    lines = [line(shipdate=day) for day in ship_dates]
    orders = make_orders((1, START_2000), (None, None))
    assert_rows_equal(
        report("unshipped_orders", lines, orders=orders), [(2, None, None)]
    )
    assert_rows_equal(
        report("shipping_delays", lines, orders=orders), [(None, 1, 2, 1)]
    )


def test_bulk_lines_must_strictly_exceed_product_threshold(report):
    part_quantities = [
        (1, 1),
        (1, 3),
        (1, None),
        (2, 1),
        (2, 1),
        (2, 4),
        (3, 1),
        (3, 9),
    ]
    lines = [
        line(partkey=part, quantity=quantity) for part, quantity in part_quantities
    ]
    assert_rows_equal(
        report(
            "bulk_lines", lines, part=[{"partkey": 1, "brand": "b"}, {"partkey": 2}]
        ),
        [(None, 1, 100)],
    )


def test_varied_baskets_count_distinct_non_null_products(report):
    lines = [
        line(order, partkey=part)
        for order in (1, 2)
        for part in (*range(6 + order), 0, None)
    ]
    assert_rows_equal(report("varied_baskets", lines), [(2, 8, 10)])


@pytest.mark.parametrize(
    "name",
    [
        "lapsed_products",
        "loyal_customers",
        "urgent_buyers",
        "year_over_year",
        "channel_growth",
    ],
)
def test_year_filters_are_pushed_down_to_scan(spark, tiny_dir, capsys, name):
    getattr(queries, name)(spark, tiny_dir).explain("formatted")
    pushed_filters = [
        row
        for row in capsys.readouterr().out.splitlines()
        if row.startswith("PushedFilters") and "date" in row
    ]
    assert pushed_filters and all(
        "GreaterThanOrEqual" in row and "LessThan(" in row for row in pushed_filters
    )


def test_bulk_lines_scans_lineitem_once(spark, tiny_dir, capsys):
    queries.bulk_lines(spark, tiny_dir).explain("formatted")
    assert capsys.readouterr().out.count("lineitem.parquet") == 1
