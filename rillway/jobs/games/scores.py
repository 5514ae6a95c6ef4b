"""Batch aggregation of user and team scores."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName
from rillway.functions.text import to_delimited_string
from rillway.functions.times import HOUR
from rillway.jobs.games.log import try_parse_scores
from rillway.operators.metrics import Outcome, counter, observed
from rillway.operators.windows import fixed_windows
from rillway.sources.catalog import CatalogTable
from rillway.sources.text import read_lines, write_lines

TEAM_SCORES_SCHEMA = "window_start timestamp, team string, total_score bigint"


def total_user_scores(
    spark: SparkSession, log_files: str, output: str, separator: str = "\n"
) -> Outcome:
    """Sum each user's scores from raw log files into ``user,total`` lines, and count the lines that fail to parse."""
    totals, metrics = _totals(
        try_parse_scores(read_lines(spark, log_files, separator)), "user_name"
    )
    write_lines(
        totals, to_delimited_string("user_name", "total_score"), output, separator
    )
    stored = read_lines(spark, output, separator).selectExpr(
        "split_part(line, ',', 1) AS user_name",
        "bigint(split_part(line, ',', 2)) AS total_score",
    )
    return Outcome(stored, metrics.get)


def total_team_scores(
    log: DataFrame,
    table: CatalogTable,
    start: datetime,
    stop: datetime,
    size: timedelta = HOUR,
) -> Outcome:
    """Write each team's score per window to a table, for the events strictly between ``start`` and ``stop``.

    Only the partitions of windows with scores are overwritten, so rerunning a day is idempotent.
    """
    in_range = (F.col("event_time") > start) & (F.col("event_time") < stop)
    events = try_parse_scores(log.select("line")).filter(
        in_range | F.isnull("event_time")
    )
    totals, metrics = _totals(
        events, "team", fixed_windows(size).start("event_time").alias("window_start")
    )
    stored = table.replace_partitions(
        totals, TEAM_SCORES_SCHEMA, "window_ms", F.unix_millis("window_start")
    )
    return Outcome(stored, metrics.get)


def _totals(
    events: DataFrame, key: str, *extra_keys: ColumnOrName
) -> tuple[DataFrame, Observation]:
    """Sum scores per group. Malformed lines have a null ``key`` and are counted as parse errors, then dropped."""
    totals = events.groupBy(key, *extra_keys).agg(
        F.sum("score").alias("total_score"), F.count("*").alias("lines")
    )
    totals, metrics = observed(totals, parse_errors=counter("lines", F.isnull(key)))
    return totals.filter(F.isnotnull(key)).drop("lines"), metrics
