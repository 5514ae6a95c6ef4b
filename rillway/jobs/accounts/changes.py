"""Keep a table in sync with its change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.operators.schemas import to_camel_case, flatten, rename_fields
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow, MergeFlow
from rillway.streaming.tables import TableView


def apply_changes(
    table: DataFrame, changes: Stream, key: str = "id", changed_key: str = "person_id"
) -> Flow:
    """Merge inserts, updates and deletes into ``table``, keeping the change with the highest ``change_seq`` per key.

    A delete (null ``after_row``) is stored as a tombstone and filtered out on read, so an older change arriving
    out of order can't restore the row. ``last_seq`` is null for rows that never changed.
    """
    fields = changes.schema["after_row"].dataType.names
    initial_state = F.struct(
        F.lit(None).cast("long").alias("change_seq"),
        F.struct(*fields).alias("after_row"),
    )
    return MergeFlow(
        changes.select(
            F.col(changed_key).alias(key),
            F.struct("change_seq", "after_row").alias("newest"),
        ),
        keys=[key],
        merge={"newest": "max(newest)"},
        start=table.select(key, initial_state.alias("newest")),
        shown=TableView(
            [key, "newest.after_row.*", "newest.change_seq AS last_seq"],
            "newest.after_row IS NOT NULL",
        ),
    )


def flatten_change_log(changes: DataFrame) -> DataFrame:
    """Flatten the change log, drop card numbers and convert column names to camelCase for downstream tools."""
    redacted_cols = {
        name: F.col(name).dropFields("credit_card")
        for name in ("before_row", "after_row")
    }
    return rename_fields(
        flatten(changes.withColumns(redacted_cols).drop("metadata", "arrival_time")),
        to_camel_case,
    )
