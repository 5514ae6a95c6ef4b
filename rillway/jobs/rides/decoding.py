"""Validation, decoding and exactly-once delivery of position messages."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import with_columns_evaluated_once
from rillway.functions.json import (
    is_present,
    json_int,
    json_number,
    parse_json_object,
    json_string,
    try_decode_utf8,
)
from rillway.operators.routing import RoutedRows, route_errors
from rillway.plans.lineage import cached
from rillway.sources.catalog import CatalogTable
from rillway.sources.messages import MESSAGE_ID_COLUMNS, headers_to_map
from rillway.sources.tables import write_table
from rillway.streaming.delivery import DeduplicatedMessageFlow
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow
from rillway.streaming.output import LiveResult, StreamOutput

# Maps each position message field to the parser for its JSON type.
FIELD_PARSERS = {
    "ride_id": json_string,
    "ride_status": json_string,
    "latitude": json_number,
    "longitude": json_number,
    "passenger_count": json_int,
}
POSITIONS_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, "
    "latitude double, longitude double, passenger_count int, record_time timestamp"
)


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse the JSON payload into ``body`` (null if malformed) and extract ``fields`` (null if missing or mistyped)."""
    parsed = messages.withColumn(
        "body", parse_json_object(try_decode_utf8("payload"), fields)
    )
    return with_columns_evaluated_once(
        parsed, **{field: FIELD_PARSERS[field](f"body.{field}") for field in fields}
    )


def route_messages(messages: DataFrame, output: str) -> RoutedRows:
    """Write valid messages to ``good`` as typed rows, and invalid ones to ``quarantine`` with payload and error."""
    error = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(try_decode_utf8("payload").isNull(), "encoding")
        .when(F.col("body").isNull(), "syntax")
        .when(
            ~reduce(and_, [is_present(f"body.{field}") for field in FIELD_PARSERS]),
            "missing",
        )
        .when(~reduce(and_, [F.isnotnull(field) for field in FIELD_PARSERS]), "type")
    )
    metadata_columns = [*MESSAGE_ID_COLUMNS, "record_time"]
    validated = decode(
        messages.select(*metadata_columns, "payload").distinct(), *FIELD_PARSERS
    ).withColumn("error", error)
    with cached(
        validated.drop("body").withColumn(
            "payload_bytes", F.length("payload").cast("long")
        )
    ) as cached_df:
        valid_df, invalid_df = route_errors(cached_df)
        return RoutedRows(
            write_table(valid_df.drop("payload"), f"{output}/good"),
            write_table(invalid_df.drop(*FIELD_PARSERS), f"{output}/quarantine"),
        )


def load_positions(
    messages: Stream, out: StreamOutput, table: CatalogTable
) -> LiveResult:
    """Append messages with coordinates and a passenger count to ``table`` exactly once."""
    fields = ["latitude", "longitude", "passenger_count"]
    positions = (
        decode(messages, *fields)
        .select(*MESSAGE_ID_COLUMNS, *fields, "record_time")
        .dropna(subset=fields)
    )
    return DeduplicatedMessageFlow(positions).publish_to(out, table, POSITIONS_SCHEMA)


def relay_topics(messages: Stream, topics: Sequence[str] = ()) -> Flow:
    """Deduplicate messages with a non-null payload from ``topics`` (all if empty) and forward them unchanged."""
    filtered = messages.filter(F.col("topic").isin(*topics)) if topics else messages
    return DeduplicatedMessageFlow(filtered.filter("payload IS NOT NULL"))


def extract_headers(
    messages: DataFrame, names: Sequence[str] = ("app", "hop")
) -> DataFrame:
    """Return each message's sorted header names and the values of the headers listed in ``names``."""
    headers_df = (
        messages.select(*MESSAGE_ID_COLUMNS, "headers")
        .distinct()
        .withColumn("headers", headers_to_map("headers"))
    )
    header_values = [F.col("headers")[name.lower()].alias(name) for name in names]
    return headers_df.select(
        *MESSAGE_ID_COLUMNS,
        F.sort_array(F.map_keys("headers")).alias("header_names"),
        *header_values,
    )
