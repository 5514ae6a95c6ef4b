"""Helpers for code that accepts either a Column or a column name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias each column or SQL expression with its keyword argument name."""
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def prevent_filter_pushdown(value: Column) -> Column:
    """Block filter pushdown through ``value``, so an expensive parse isn't repeated for each downstream filter."""
    return F.explode_outer(F.array(value))


def with_columns_evaluated_once(
    rows: DataFrame, /, **columns: ColumnOrName
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how many downstream filters reference them."""
    return rows.select("*", F.inline_outer(F.array(F.struct(*named(**columns)))))
