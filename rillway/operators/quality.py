"""Declarative data quality rules and assertions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column
from rillway.operators.bags import bag_diff
from rillway.plans.skew import skew_join

_MAX_EXAMPLES = 5


class RuleViolation(Exception):
    """Raised when a dataset violates a required data quality rule."""


def is_within_tolerance(
    value: ColumnOrName, expected: ColumnOrName, tolerance: float
) -> Column:
    """Return a rule that ``value`` is within ``tolerance`` of ``expected``. Null, NaN and infinity violate it."""
    return F.abs(as_column(value) - as_column(expected)) <= tolerance


def flag_known(
    df: DataFrame, column: str, reference_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is true where ``column`` has a match in the single-column ``reference_df``."""
    lookup_df = reference_df.toDF(column).distinct().withColumn(output_col, F.lit(True))
    return skew_join(df, lookup_df, [column], "left").fillna({output_col: False})


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], id_col: str, strict: bool = False
) -> DataFrame:
    """Evaluate ``rules`` in a single pass and return a report with one row per rule.

    The report contains ``rule_name``, ``violations``, the smallest violating ID and ``passed``. A rule that evaluates
    to false or null counts as a violation. With ``strict``, any violation raises ``RuleViolation``.
    """
    rule_metrics = []
    for name, rule in rules.items():
        is_violation = ~rule.eqNullSafe(True)
        rule_metrics.append(
            F.struct(
                F.lit(name).alias("rule_name"),
                F.count_if(is_violation).alias("violations"),
                F.min(F.when(is_violation, F.col(id_col))).alias(f"first_{id_col}"),
            )
        )
    report_df = df.agg(F.array(*rule_metrics).alias("verdicts")).select(
        F.inline("verdicts")
    )
    report_df = report_df.withColumn("passed", F.col("violations") == 0)
    if not strict:
        return report_df
    results = report_df.collect()
    if failures := [
        f"{result.rule_name} ({result.violations} rows)"
        for result in results
        if not result.passed
    ]:
        raise RuleViolation(f"violated: {', '.join(failures)}")
    return df.sparkSession.createDataFrame(results, report_df.schema)


def require_empty(df: DataFrame, description: str = "unexpected rows") -> None:
    """Raise ``RuleViolation`` with a few example rows if ``df`` is not empty."""
    if examples := df.take(_MAX_EXAMPLES):
        raise RuleViolation(f"{description}, such as {examples}")


def require_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Raise ``RuleViolation`` unless both DataFrames have the same rows, counting duplicates and ignoring order."""
    require_empty(
        bag_diff(actual_df, expected_df).filter("left_only > 0 OR right_only > 0"),
        "rows that differ",
    )
