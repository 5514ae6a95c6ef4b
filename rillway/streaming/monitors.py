"""Pass streams through unchanged while reporting the row count and lag of each."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillway.functions.columns import named
from rillway.functions.numbers import floor_divide
from rillway.operators.joins import tagged_union
from rillway.operators.metrics import gauge
from rillway.operators.windows import fixed_windows
from rillway.streaming.carry import Stepped, MicroBatchContext
from rillway.streaming.feeds import (
    ARRIVAL_COLUMN,
    HEARTBEAT_COLUMN,
    is_heartbeat,
    drop_heartbeats,
)
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.tables import BatchTable


def monitor_streams(
    streams: Mapping[str, DataFrame],
    output: StreamOutput,
    event_time_col: str,
    period: timedelta,
) -> LiveResult:
    """Append each stream to a table of the same name and emit a report for each non-empty arrival-time period.

    A report contains the ``source``, the period's end as ``report_time``, the cumulative row count ``elements``, and
    the gauge ``lag_ms``: arrival time minus event time for the latest row, which arrived at ``gauge_time``. It is
    appended once its stream advances to a later period. The state holds each stream's open period.
    """
    spark = next(iter(streams.values())).sparkSession
    output_tables = {name: BatchTable(spark, output.path(name)) for name in streams}
    flagged_streams = {
        name: df.withColumn(HEARTBEAT_COLUMN, is_heartbeat(df))
        for name, df in streams.items()
    }
    source = F.coalesce(*[F.when(F.col(name).isNotNull(), name) for name in streams])
    lag_ms = floor_divide(
        F.unix_micros(ARRIVAL_COLUMN) - F.unix_micros(event_time_col), F.lit(1000)
    )
    source_window = Window.partitionBy("source").orderBy("report_time")

    def update_state(context: MicroBatchContext) -> DataFrame:
        for name, table in output_tables.items():
            table.add(
                context.batch,
                drop_heartbeats(
                    context.arrived.filter(F.col(name).isNotNull()).select(f"{name}.*")
                ),
            )
        is_data = ~F.col(HEARTBEAT_COLUMN)
        metrics_df = context.arrived.select(
            *named(
                source=source,
                report_time=fixed_windows(period).end(ARRIVAL_COLUMN),
                elements=is_data.cast("long"),
            ),
            *named(lag_ms=lag_ms, gauge_time=F.when(is_data, F.col(ARRIVAL_COLUMN))),
        )
        grouped_by_period = context.with_carried(metrics_df, "open").groupBy(
            "source", "report_time"
        )
        aggregates = named(
            elements="sum(elements)",
            lag_ms=gauge("lag_ms", "gauge_time"),
            gauge_time="max(gauge_time)",
        )
        is_latest = F.lead("report_time").over(source_window).isNull()
        return grouped_by_period.agg(*aggregates).withColumns(
            {"elements": F.sum("elements").over(source_window), "open": is_latest}
        )

    def emit_reports(state_df: DataFrame) -> DataFrame:
        return state_df.filter("NOT open AND gauge_time IS NOT NULL").drop("open")

    return Stepped(
        tagged_union(
            [ARRIVAL_COLUMN, event_time_col, HEARTBEAT_COLUMN], **flagged_streams
        ),
        update_state,
        emit_reports,
    ).publish(output)
