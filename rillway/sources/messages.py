"""Helpers for message broker records, which have a topic, partition, offset, headers, key, payload and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName
from rillway.functions.text import lower_case
from rillway.sources.formats import TIMESTAMP_OPTIONS

MESSAGE_ID_COLUMNS = ["topic", "partition_id", "msg_offset"]


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the jobs' message schema. They must be read with ``includeHeaders``."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "topic",
        "CAST(partition AS bigint) AS partition_id",
        "CAST(headers AS array<struct<name: string, content: string>>) AS headers",
        "key AS msg_key",
        "value AS payload",
        "timestamp AS record_time",
    )


def to_kafka(messages_df: DataFrame, topic: str) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = F.col("headers").cast("array<struct<key: string, value: binary>>")
    return messages_df.select(
        F.lit(topic).alias("topic"),
        F.expr("msg_key AS key"),
        F.expr("payload AS value"),
        headers,
    )


def to_json_payload(*fields: ColumnOrName) -> Column:
    """Serialize ``fields`` as a UTF-8 JSON object with explicit nulls and microsecond-precision timestamps."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", **TIMESTAMP_OPTIONS}
    ).cast("binary")


def headers_to_map(headers: ColumnOrName) -> Column:
    """Convert an array of ``(name, content)`` headers to a map keyed by lowercase name.

    Duplicate names keep the last value. Headers with a null name are skipped.
    """

    def upsert_header(acc: Column, header: Column) -> Column:
        name = lower_case(header["name"])
        other_headers = F.map_filter(acc, lambda key, _: key != name)
        return F.when(name.isNull(), acc).otherwise(
            F.map_concat(other_headers, F.create_map(name, header["content"]))
        )

    empty_map = F.create_map().cast("map<string, string>")
    return F.coalesce(F.aggregate(headers, empty_map, upsert_header), empty_map)
