"""Tests for schemas, routing, data quality rules, metrics, DataFrame helpers and SQL."""

import math
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rillway.operators import frames, quality, routing, schemas
from rillway.operators.bags import bag_diff
from rillway.operators.sql import ScalarFunction, TableFunction, run_sql
from tests.comparing import assert_rows_equal, collect_rows
from tests.sessions import table


@pytest.fixture(scope="module")
def numbers(spark):
    return table(spark, "id int, x long", [(1, 5), (2, 0), (3, None), (4, 50)])


def test_narrowing_casts_and_unknown_fields_are_rejected_before_reading_rows(spark):
    unreadable_df = spark.range(1).selectExpr(
        "struct(bigint(raise_error('read')) AS x) AS inner"
    )
    for target_schema in (
        "inner struct<x: int>",
        "inner struct<y: long>",
        "inner long",
        "other long",
    ):
        with pytest.raises(schemas.SchemaError):
            schemas.cast_rows(unreadable_df, target_schema)
    with pytest.raises(schemas.SchemaError):
        schemas.reshape(unreadable_df, {"a": {"b": "inner.y"}})
    schemas.cast_rows(unreadable_df, "inner struct<x: decimal(21,2)>")


def test_out_of_range_values_are_reported_instead_of_coerced(spark):
    valid_rows = [(127, 1.005, [1, None], {"a": 1}), (None, -99.994, None, None)]
    invalid_rows = [
        (128, 1.0, [], {}),
        (1, 99.995, [], {}),
        (1, math.nan, [], {}),
        (1, 1.0, [1, 300], {"a": 300}),
    ]
    df = table(
        spark,
        "n int, x double, list array<int>, map map<string, int>",
        valid_rows + invalid_rows,
    )
    target_schema = (
        "x decimal(4,2), n tinyint, list array<tinyint>, map map<string, tinyint>"
    )
    passed_df, failed_df = schemas.cast_rows(df, target_schema, allow_narrowing=True)
    assert_rows_equal(
        passed_df,
        [
            (Decimal("1.01"), 127, [1, None], [("a", 1)]),
            (Decimal("-99.99"), None, None, None),
        ],
    )
    assert_rows_equal(
        failed_df.select("error"),
        [("no fit: n",), ("no fit: x",), ("no fit: x",), ("no fit: list, map",)],
    )


def test_nested_fields_are_renamed_recursively(spark):
    df = table(spark, "outer_field array<struct<inner_field: int>>", [([(1,)],)])
    camel_case_df = schemas.rename_fields(df, schemas.to_camel_case)
    assert_rows_equal(camel_case_df.selectExpr("outerField[0].innerField"), [(1,)])
    assert (
        schemas.rename_fields(camel_case_df, schemas.to_snake_case).dtypes == df.dtypes
    )


def test_split_by_tags_routes_matched_and_unmatched_rows(numbers):
    outputs = routing.split_by_tags(
        numbers, {"positive": F.expr("x > 0"), "large": F.expr("x > 9")}, rest="other"
    )
    ids_by_tag = {
        tag: sorted(row[0] for row in collect_rows(df)) for tag, df in outputs.items()
    }
    assert ids_by_tag == {"positive": [1, 4], "large": [4], "other": [2, 3]}


def test_partition_does_not_silently_drop_rows(numbers):
    assert [
        partition_df.count()
        for partition_df in routing.partition(numbers, 3, F.expr("id % 3"))
    ] == [1, 2, 1]
    with pytest.raises(PySparkException):
        routing.partition(numbers, 3, F.col("id"))[0].collect()


def test_udf_exceptions_are_routed_to_failed_rows(numbers):
    passed_df, failed_df = routing.route_errors(
        routing.try_map(numbers, "x", lambda x: 100 // x, LongType(), "share")
    )
    assert_rows_equal(passed_df, [(1, 5, 20), (4, 50, 2)])
    assert_rows_equal(
        failed_df.selectExpr("id", "split(error, ':')[0]"),
        [(2, "ZeroDivisionError"), (3, "TypeError")],
    )


def test_check_rules_reports_violations_or_raises_in_strict_mode(numbers):
    rules = {"positive": F.expr("x > 0"), "has_id": F.isnotnull("id")}
    assert_rows_equal(
        quality.check_rules(numbers, rules, "id"),
        [("positive", 2, 2, False), ("has_id", 0, None, True)],
    )
    empty_input_report = quality.check_rules(numbers.limit(0), rules, "id", strict=True)
    assert_rows_equal(
        empty_input_report, [("positive", 0, None, True), ("has_id", 0, None, True)]
    )
    with pytest.raises(quality.RuleViolation, match="positive"):
        quality.check_rules(numbers, rules, "id", strict=True)


def test_bag_comparison_counts_duplicates_and_is_null_safe(spark):
    left_df = table(spark, "x int", [(1,), (1,), (1,), (None,), (2,)])
    right_df = table(spark, "x int", [(1,), (None,), (None,)])
    assert_rows_equal(
        bag_diff(left_df, right_df), [(1, 2, 1, 0), (None, 0, 1, 1), (2, 1, 0, 0)]
    )
    quality.require_same_rows(left_df, left_df.orderBy("x"))
    with pytest.raises(quality.RuleViolation):
        quality.require_same_rows(left_df, left_df.distinct())


def test_dataframes_are_unioned_by_name_and_joined_on_index(spark):
    first_df = table(spark, "key int, a int", [(1, 10), (None, 0)])
    second_df = table(spark, "b int, key int", [(20, 2), (1, None)])
    assert frames.union_with_label(
        {"f": first_df, "s": second_df}, "source", "inner"
    ).columns == ["source", "key"]
    assert_rows_equal(
        frames.join_on_index([first_df, second_df], ["key"]),
        [(1, 10, None), (2, None, 20), (None, 0, 1)],
    )


def test_run_sql_binds_parameters_without_leaking_temp_views(spark, numbers):
    initial_view_count = spark.sql("SHOW VIEWS").count()
    query = "WITH large AS (SELECT * FROM t WHERE x >= :least) SELECT id, '{b}' FROM large ORDER BY id -- note;"
    assert_rows_equal(
        run_sql(query, {"t": numbers}, {"least": 5}), [(1, "{b}"), (4, "{b}")]
    )
    assert_rows_equal(
        run_sql("SELECT id FROM t WHERE x = ?", {"t": numbers}, [0]), [(2,)]
    )
    assert spark.sql("SHOW VIEWS").count() == initial_view_count


def test_udfs_are_set_up_before_processing_and_torn_down_after(
    spark, numbers, tmp_path
):
    log_dir = str(tmp_path)

    class RowCountMixin:
        def setup(self):
            self.rows = 0

        def teardown(self):
            Path(log_dir, f"{type(self).__name__}-{uuid4().hex}").write_text(
                str(self.rows)
            )

    class Product(RowCountMixin, ScalarFunction):
        returns = "int"

        def evaluate(self, left, right):
            self.rows += len(left)
            return left * right

    class Halves(RowCountMixin, TableFunction):
        returns = "half int"

        def generate(self, number):
            self.rows += 1
            return [(number // 2,)] * 2 if number % 2 == 0 else []

    Product().register(spark, "multiplied")
    Halves().register(spark, "halves")
    result = run_sql(
        "SELECT multiplied(id, half) FROM t, LATERAL halves(id)", {"t": numbers}
    )
    assert_rows_equal(result, [(2,), (2,), (8,), (8,)])
    for name in ("Product", "Halves"):
        assert sum(int(log.read_text()) for log in tmp_path.glob(f"{name}-*")) == 4
