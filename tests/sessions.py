"""Test helpers for creating a local SparkSession and small DataFrames."""

import io
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from rillway.session import build_session


def build_local_session() -> SparkSession:
    return build_session(
        "rillway tests",
        # Use four cores and retry failed tasks once.
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms4g -XX:TieredStopAtLevel=1",
            "spark.sql.shuffle.partitions": "3",
            # A half-hour offset with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@contextmanager
def override_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


class Scan(NamedTuple):
    location: str
    columns: list[str]


def get_file_scans(df: DataFrame) -> list[Scan]:
    """Return the file scans in the physical plan of ``df``, including its subqueries."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    matches = re.findall(
        r"Location: ([^\n]*).*?ReadSchema: ([^\n]*)", plan.getvalue(), re.DOTALL
    )
    return [
        Scan(location, re.findall(r"(\w+):", schema)) for location, schema in matches
    ]
