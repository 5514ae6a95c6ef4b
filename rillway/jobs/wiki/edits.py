"""Word counts, hashtag autocompletion and edit sessions from a JSON Lines export."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate, checksum
from rillway.functions.columns import with_columns_evaluated_once
from rillway.functions.json import json_number, parse_json_object, json_string
from rillway.functions.regex import find_all
from rillway.functions.text import ASCII_WORD, words
from rillway.functions.times import DAY, HOUR, MICROSECOND, MINUTE, shift_time
from rillway.jobs.text.search import top_words_per_prefix
from rillway.operators.ranking import top_n_per_key
from rillway.operators.sessions import sessionize
from rillway.operators.windows import assign_windows, fixed_windows, sliding_windows
from rillway.sources.catalog import CatalogTable
from rillway.sources.formats import export_rows, import_rows
from rillway.sources.text import read_lines
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.revisions import RevisionFlow, SlidingRevisionScope
from rillway.streaming.sinks import CatalogBatchSink

# Group 1 captures the tag without the leading "#".
HASHTAG_PATTERN = "#([A-Za-z0-9_]+)"
WORD_COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, word string, occurrences bigint"
)
_MAX_EPOCH_SECONDS = 10**10


def parse_edits(export: DataFrame, field: str) -> DataFrame:
    """Parse the string ``field`` and the epoch ``seconds`` from each line, skipping lines that lack either."""
    edits = export.select(parse_json_object("line", [field, "timestamp"]).alias("edit"))
    typed_df = with_columns_evaluated_once(
        edits,
        **{field: json_string(f"edit.{field}")},
        seconds=json_number("edit.timestamp"),
    )
    return typed_df.drop("edit").filter(
        f"{field} IS NOT NULL AND seconds BETWEEN 0 AND {_MAX_EPOCH_SECONDS}"
    )


def count_comment_words(
    export: Stream, out: StreamOutput, table: CatalogTable, size: timedelta = 2 * MINUTE
) -> LiveResult:
    """Count comment words per window and append each micro-batch's counts to ``table``, creating it if needed.

    Late comments append extra rows for their window. The ``<table>_totals`` view sums these partial counts.
    """
    spark = export.sparkSession
    keys = ["window_start", "window_end", "word"]
    comments = assign_windows(_parse_comments(export), "time", fixed_windows(size))
    occurrences = comments.withColumn("word", words("comment", ASCII_WORD))
    sink = CatalogBatchSink(spark, out, table, WORD_COUNTS_SCHEMA)
    view = f"{table.name}_totals"
    totals_sql = f"SELECT {', '.join(keys)}, sum(occurrences) AS occurrences FROM {table.name} GROUP BY ALL"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {totals_sql}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.add(
            batch_id, batch_df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
        )

    return LiveResult(
        out.each_batch(occurrences.select(*keys), write_batch),
        lambda: spark.table(view),
    )


def complete_hashtags(
    export: Stream,
    size: timedelta = DAY,
    period: timedelta = 6 * HOUR,
    completions: int = 5,
) -> Flow:
    """Return the most frequent hashtags for each prefix and sliding window."""
    windows = sliding_windows(size, period)

    def rank_hashtags(slice_counts: DataFrame) -> DataFrame:
        per_window = assign_windows(slice_counts, "slice_start", windows).groupBy(
            "window_start", "tag"
        )
        top_tags = top_words_per_prefix(
            per_window.agg(F.sum("uses").alias("uses")),
            ["window_start"],
            "tag",
            "uses",
            completions,
        )
        return top_tags.select("window_start", "prefix", "place", "tag", "uses")

    tags = _parse_comments(export).select(
        windows.start("time").alias("slice_start"),
        F.explode(find_all("comment", HASHTAG_PATTERN, 1)).alias("tag"),
        F.lit(1).alias("uses"),
    )
    return RevisionFlow(
        tags,
        rank_hashtags,
        SlidingRevisionScope(windows),
        ["slice_start", "tag"],
        {"uses": "sum(uses)"},
    )


def top_edit_sessions(
    spark: SparkSession,
    export_files: str,
    output: str,
    gap: timedelta = HOUR,
    size: timedelta = 30 * DAY,
    count: int = 10,
    separator: str | None = None,
) -> DataFrame:
    """Rank sessions by edit count within the window they end in, and write the top ``count`` as JSON Lines."""
    edits = parse_edits(
        read_lines(spark, export_files, separator), "contributor_username"
    ).selectExpr(
        "contributor_username AS user_name",
        "timestamp_millis(floor(seconds * 1000 + 0.5)) AS time",
    )
    sessions = sessionize(
        edits, ["user_name"], "time", gap, edits=MergeableAggregate("sum", F.lit(1))
    )
    windowed_df = sessions.withColumn(
        "window_start",
        fixed_windows(size).start(shift_time("session_end", -MICROSECOND)),
    )
    top_sessions = top_n_per_key(
        windowed_df,
        ["window_start"],
        [F.desc("edits"), "user_name", "session_start"],
        count,
    )
    top_sessions = top_sessions.select("window_start", "place", *sessions.columns)
    export_rows(top_sessions, output, "json", compression="none")
    return import_rows(spark, output, "json", top_sessions.schema)


def compute_file_checksums(export: DataFrame) -> DataFrame:
    """Compute a record count and an order-independent checksum per export file, for verifying copies."""
    return export.groupBy("export_file").agg(
        F.count("*").alias("records"), checksum("line").alias("checksum")
    )


def _parse_comments(export: DataFrame) -> DataFrame:
    epoch_micros_expr = "floor(seconds) * 1000000 + floor(seconds % 1 * 1000000)"
    return parse_edits(export, "comment").selectExpr(
        "comment", f"timestamp_micros({epoch_micros_expr}) AS time"
    )
