"""Run reports individually or as a timed suite. Each report is a Spark SQL file in the ``sql`` directory."""

import time
from collections.abc import Mapping, Sequence
from datetime import date
from importlib.resources import files
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.operators.metrics import observed
from rillway.operators.sql import run_sql
from rillway.sources.formats import export_rows, import_rows, read_csv

# Default parameters by report name.
REPORTS: dict[str, dict[str, Any]] = {
    "brand_revenue": {"month": 12},
    "high_returners": {"year": 2000},
    "split_orders": {"first_day": date(2001, 4, 1)},
    "margin_rollup": {},
    "running_channels": {},
    "quarter_deviation": {},
    "channel_overlap": {},
    "channel_growth": {"year": 1999},
    "returns_and_web_sales": {},
    "regional_share": {"year": 2000},
    "loyal_customers": {"year": 2000},
    "lapsed_products": {"year": 2001},
    "overdrawn_partners": {},
    "year_over_year": {"year": 2000},
    "urgent_buyers": {"year": 2000},
    "unshipped_orders": {},
    "shipping_delays": {},
    "bulk_lines": {},
    "varied_baskets": {"products": 8},
}
SCHEMAS = {
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
        "o_orderpriority string"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}
DELIMITED_OPTIONS = {"sep": "|", "header": "false"}

# Round half away from zero like round(), but avoid its per-row decimal conversion.
_PRICE_CENTS_SQL = (
    "try_cast(l_extendedprice * 100 + signum(l_extendedprice) / 2 AS bigint)"
)


def run_report(
    sql: str, tables: Mapping[str, DataFrame], parameters: dict[str, Any] | None = None
) -> DataFrame:
    """Run SQL over the star schema, adding ``l_cents`` (price in cents, null if not finite) to ``lineitem``."""
    return run_sql(
        sql,
        {
            **tables,
            "lineitem": tables["lineitem"].withColumn(
                "l_cents", F.expr(_PRICE_CENTS_SQL)
            ),
        },
        parameters,
    )


def run_named_report(
    name: str, tables: Mapping[str, DataFrame], **parameters: Any
) -> DataFrame:
    """Run a report from ``REPORTS``, overriding its defaults with ``parameters``."""
    sql = files(__package__).joinpath("sql", f"{name}.sql").read_text()
    return run_report(sql, tables, REPORTS[name] | parameters)


def write_report(result: DataFrame, output: str) -> DataFrame:
    """Write a report result to CSV and read it back with the same schema."""
    export_rows(result, output, "csv", compression="none")
    return import_rows(result.sparkSession, output, "csv", result.schema)


def run_suite(
    spark: SparkSession,
    table_files: str,
    output: str,
    reports: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Run reports over pipe-delimited files at ``<table_files>/<table>``, and write each result and a summary.

    A failed report is recorded in the summary with its error and does not stop the remaining reports.
    """
    if unknown := sorted(set(reports) - REPORTS.keys()):
        raise ValueError(f"unknown reports {unknown}; choose from {', '.join(REPORTS)}")
    tables = {
        name: read_csv(spark, f"{table_files}/{name}", schema, **DELIMITED_OPTIONS)
        for name, schema in SCHEMAS.items()
    }

    def run_timed_report(name: str) -> dict[str, Any]:
        start_time = time.monotonic()
        row_count = None
        error = None
        try:
            result, metrics = observed(
                run_named_report(name, tables), rows=F.count("*")
            )
            write_report(result, f"{output}/{name}")
            row_count = metrics.get["rows"]
        except (PySparkException, Py4JJavaError) as exc:
            error = "\n".join(str(exc).splitlines()[:2])
        status = "succeeded" if error is None else "failed"
        return {
            "report": name,
            "status": status,
            "rows": row_count,
            "seconds": time.monotonic() - start_time,
            "error": error,
        }

    summary = pa.Table.from_pylist([run_timed_report(name) for name in reports])
    schema = "report string, status string, rows bigint, seconds double, error string"
    return write_report(
        spark.createDataFrame(summary, schema).coalesce(1), f"{output}/summary"
    )
