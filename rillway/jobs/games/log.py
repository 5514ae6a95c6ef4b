"""Parsers for game log lines in the format ``user,team,score,epoch milliseconds,readable time``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rillway.functions.columns import prevent_filter_pushdown
from rillway.operators.routing import try_map
from rillway.streaming.feeds import is_heartbeat

# Matches the start of a valid line. The capture groups are user, team, score and event time.
SCORE_LINE_PATTERN = r"^([^,]+),([^,]+),(-?[0-9]{1,9}),([0-9]{13}),"


def parse_scores(log: DataFrame) -> DataFrame:
    """Replace ``line`` with ``user_name``, ``team``, ``score`` and ``event_time``, dropping malformed lines."""
    return try_parse_scores(log).filter(F.isnotnull("user_name") | is_heartbeat(log))


def try_parse_scores(log: DataFrame) -> DataFrame:
    """Like ``parse_scores``, but keep malformed lines, with nulls in all four fields."""
    fields = F.when(F.col("line").rlike(SCORE_LINE_PATTERN), F.split("line", ",", 5))
    return log.withColumn("fields", prevent_filter_pushdown(fields)).selectExpr(
        *[column for column in log.columns if column != "line"],
        "fields[0] AS user_name",
        "fields[1] AS team",
        "bigint(fields[2]) AS score",
        "timestamp_millis(bigint(fields[3])) AS event_time",
    )


def parse_client_timestamps(log: DataFrame) -> DataFrame:
    """Parse each message's local timestamp with ``datetime.fromisoformat``, recording the exception on failure."""

    def parse_local_time(line: str) -> datetime:
        return datetime.fromisoformat(line.split(",")[4]).replace(tzinfo=None)

    return try_map(
        log.select("message_id", "line"),
        "line",
        parse_local_time,
        TimestampNTZType(),
        "local_time",
    )
