"""Run user-defined Spark SQL over named tables and streams, and register Python UDFs and UDTFs for it."""

from collections.abc import Iterable, Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: dict[str, Any] | list | None = None,
) -> DataFrame:
    """Run a query that references ``tables`` by name, binding ``parameters`` to ``:name`` or ``?`` markers.

    Table names are scoped to this query: nothing is left in the catalog, and jobs can't see each other's inputs.
    """
    spark = next(iter(tables.values())).sparkSession
    inputs = {f"input_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, inputs, strict=True)
    )
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", args=parameters or None, **inputs
    )


class UserFunction:
    """Base class for UDFs that manage resources. Each task calls ``setup`` before its rows and ``teardown`` after."""

    returns: str

    def setup(self) -> None:
        """Acquire per-task resources. Does nothing by default."""

    def teardown(self) -> None:
        """Release per-task resources. Does nothing by default."""


class ScalarFunction(UserFunction):
    """A vectorized scalar UDF that produces one value of type ``returns`` per row."""

    def evaluate(self, *columns: pd.Series) -> pd.Series:
        raise NotImplementedError

    def register(self, spark: SparkSession, name: str) -> None:
        def evaluate_batches(
            batches: Iterator[tuple[pd.Series, ...]],
        ) -> Iterator[pd.Series]:
            self.setup()
            try:
                for columns in batches:
                    yield (
                        self.evaluate(*columns)
                        if isinstance(columns, tuple)
                        else self.evaluate(columns)
                    )
            finally:
                self.teardown()

        spark.udf.register(name, F.pandas_udf(evaluate_batches, self.returns))


class TableFunction(UserFunction):
    """A UDTF that produces zero or more rows with schema ``returns`` per input row. Call it with ``LATERAL`` in SQL."""

    def generate(self, *values: Any) -> Iterable[tuple]:
        raise NotImplementedError

    def register(self, spark: SparkSession, name: str) -> None:
        table_function = self

        class Handler:
            def __init__(self) -> None:
                table_function.setup()

            def eval(self, *values: Any) -> Iterator[tuple]:
                yield from table_function.generate(*values)

            def cleanup(self) -> None:
                table_function.teardown()

        spark.udtf.register(name, F.udtf(Handler, returnType=self.returns))
