"""Mergeable aggregates, and aggregates that differ from Spark's built-ins on nulls, ordering or empty input."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column

CHECKSUM_HEX_DIGITS = 15


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed by merging partial aggregates. Nulls are ignored.

    If ``with_own_row`` is false, running aggregates exclude the current row.
    """

    kind: Literal["sum", "min", "max"]
    value: ColumnOrName
    with_own_row: bool = True

    def of(self, value: ColumnOrName) -> Column:
        """Aggregate ``value``, which may hold raw input or partial aggregates."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](value)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        if self.kind == "sum":
            return F.coalesce(left + right, left, right)
        return F.least(left, right) if self.kind == "min" else F.greatest(left, right)


def latest(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the last value when sorted by ``order_by``, even if it is null. Ties resolve to the greatest value."""
    return F.max(_sortable_struct(order_by, value))["value"]


def array_agg(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Collect values, including nulls, sorted by ``order_by``; null for empty input. Use only on bounded groups."""
    values = F.sort_array(F.collect_list(_sortable_struct(order_by, value)))["value"]
    return F.when(F.count("*") > 0, values)


def string_agg(value: ColumnOrName, delimiter: str = ",") -> Column:
    """Concatenate non-empty values in code-point order; empty string if there are none. Use only on bounded groups."""
    return F.array_join(
        F.sort_array(F.collect_list(F.nullif(as_column(value), F.lit("")))), delimiter
    )


def checksum(record: ColumnOrName) -> Column:
    """Sum the first 60 bits of each record's MD5 hash, modulo 2^60. Null records count as 0.

    The checksum is order-independent, and partition checksums add up (modulo 2^60) to that of the full dataset.
    """
    hashed = F.conv(F.substring(F.md5(record), 1, CHECKSUM_HEX_DIGITS), 16, 10).cast(
        "decimal(28,0)"
    )
    return F.coalesce(F.sum(hashed) % 16**CHECKSUM_HEX_DIGITS, F.lit(0)).cast("long")


def _sortable_struct(order_by: tuple[ColumnOrName, ...], value: ColumnOrName) -> Column:
    sort_keys = [
        as_column(column).alias(f"order_{index}")
        for index, column in enumerate(order_by)
    ]
    return F.struct(*sort_keys, as_column(value).alias("value"))
