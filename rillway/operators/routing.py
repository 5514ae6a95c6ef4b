"""Routing of rows to multiple outputs, including a quarantine for failed rows."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType


class RoutedRows(NamedTuple):
    """Passed and failed rows. Each input row is in exactly one output; failed rows carry the reason in ``error``."""

    passed: DataFrame
    failed: DataFrame


def partition(df: DataFrame, num_outputs: int, index: Column) -> list[DataFrame]:
    """Split ``df`` into ``num_outputs`` DataFrames by each row's ``index``. An invalid index fails the job."""
    message = F.concat_ws(
        " ",
        F.lit(f"a row's part must be from 0 to {num_outputs - 1}, not"),
        index.cast("string"),
    )
    validated_index = F.when(index.between(0, num_outputs - 1), index).otherwise(
        F.raise_error(message)
    )
    return [df.where(validated_index == i) for i in range(num_outputs)]


def split_by_tags(
    df: DataFrame, conditions: Mapping[str, Column], rest: str | None = None
) -> dict[str, DataFrame]:
    """Return the rows matching each tag's condition. If given, ``rest`` names an extra output for unmatched rows."""
    outputs = {tag: df.where(condition) for tag, condition in conditions.items()}
    if rest is not None:
        outputs[rest] = exclude(
            df, F.array_contains(F.array(*conditions.values()), True)
        )
    return outputs


def exclude(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows for which ``condition`` is false or null, the complement of ``where``."""
    return df.where(~condition.eqNullSafe(True))


def route_errors(df: DataFrame) -> RoutedRows:
    """Split rows into passed (``error`` is null) and failed (``error`` is set)."""
    return RoutedRows(
        df.where("error IS NULL").drop("error"), df.where("error IS NOT NULL")
    )


def try_map(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Any],
    return_type: DataType,
    output_col: str,
) -> DataFrame:
    """Apply ``func`` to ``column``, storing the result in ``output_col`` or the raised exception in ``error``."""
    arrow_type = to_arrow_type(return_type)

    def try_apply(value: Any) -> tuple[Any, str | None]:
        try:
            return func(value), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [try_apply(value) for value in batch[column].to_pylist()]
            batch = batch.append_column(
                output_col, pa.array([result for result, _ in results], arrow_type)
            )
            yield batch.append_column(
                "error", pa.array([error for _, error in results], pa.string())
            )

    return df.mapInArrow(
        map_batches,
        StructType(list(df.schema.fields))
        .add(output_col, return_type)
        .add("error", StringType()),
    )
