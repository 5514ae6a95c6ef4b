"""Sliding-window aggregations over traffic sensor streams.

By default, all late readings are included. Setting ``horizon`` adds a watermark that bounds state and drops late data.
"""

from datetime import timedelta

from pyspark.sql import functions as F

from rillway.functions.times import DAY, HOUR, shift_time
from rillway.operators.windows import sliding_windows
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow, UpsertFlow
from rillway.streaming.watermarks import with_optional_watermark


def max_lane_flow(
    readings: Stream,
    size: timedelta = DAY,
    period: timedelta = 6 * HOUR,
    horizon: timedelta | None = None,
) -> Flow:
    """Compute the peak reading and total flow per station and window from ``(station, lane, reading_time, flow)``."""
    totals = (
        with_optional_watermark(readings, "reading_time", horizon)
        .groupBy("station", sliding_windows(size, period).grouping("reading_time"))
        .agg(
            F.expr("min(struct(-flow AS lack, reading_time, lane)) AS peak"),
            F.sum("flow").alias("total_flow"),
        )
    )
    columns = [
        "window.start AS window_start",
        "-peak.lack AS max_flow",
        "peak.lane",
        "peak.reading_time",
        "total_flow",
    ]
    return UpsertFlow(
        totals.selectExpr("station", *columns), ["station", "window_start"]
    )


def detect_route_slowdowns(
    readings: Stream,
    size: timedelta = 3 * HOUR,
    period: timedelta = HOUR,
    ratio: float = 0.8,
    horizon: timedelta | None = None,
) -> Flow:
    """Compute the mean speed per route and window from ``(from_borough, to_borough, reading_time, speed)``.

    Flag a slowdown if a window's mean is below ``ratio`` times that of the window ending at its start. Both are
    aggregated as halves of one double-length window, so a late reading can update either without a join.
    """
    route_keys = ["from_borough", "to_borough"]
    midpoint = shift_time("window.start", size)
    in_current_window = F.col("reading_time") >= midpoint
    window_stats = (
        with_optional_watermark(readings, "reading_time", horizon)
        .select(
            "*",
            sliding_windows(2 * size, period, -size % period).grouping("reading_time"),
        )
        .groupBy(*route_keys, "window")
        .agg(
            F.count_if(in_current_window).alias("readings"),
            F.avg(F.when(in_current_window, F.col("speed"))).alias("avg_speed"),
            F.avg(F.when(~in_current_window, F.col("speed"))).alias("earlier_speed"),
        )
    )
    is_slowdown = (
        (F.col("avg_speed") < ratio * F.col("earlier_speed"))
        .eqNullSafe(True)
        .alias("slowdown")
    )
    speeds = window_stats.select(
        *route_keys,
        midpoint.alias("window_start"),
        "readings",
        "avg_speed",
        is_slowdown
    )
    return UpsertFlow(speeds.filter("readings > 0"), [*route_keys, "window_start"])
