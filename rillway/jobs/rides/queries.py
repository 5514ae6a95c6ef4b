"""Ride queries over a data directory containing the ``ride_messages`` table."""

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.rides import decoding, monitoring, tracking
from rillway.plans.lineage import new_temp_path
from rillway.sources.catalog import new_temp_table
from rillway.sources.messages import MESSAGE_ID_COLUMNS
from rillway.sources.tables import load_table
from rillway.streaming.feeds import replay, stream_table
from rillway.streaming.output import new_temp_output

DECODED_MESSAGES_SQL = """
SELECT *,
       if(json_type(body, '$.ride_id') = 'VARCHAR', body ->> '$.ride_id', NULL) AS ride_id,
       if(json_type(body, '$.ride_status') = 'VARCHAR', body ->> '$.ride_status', NULL) AS ride_status,
       try_cast(if(json_type(body, '$.latitude') ~ 'U?BIGINT|DOUBLE', body ->> '$.latitude', NULL) AS DOUBLE) latitude,
       try_cast(if(json_type(body, '$.longitude') ~ 'U?BIGINT|DOUBLE', body ->> '$.longitude', NULL) AS DOUBLE)
           AS longitude,
       try_cast(if(json_type(body, '$.passenger_count') ~ 'U?BIGINT', body ->> '$.passenger_count', NULL) AS INT)
           AS passenger_count
FROM (
    SELECT DISTINCT topic, partition_id, msg_offset, record_time, payload, try(decode(payload)) AS text,
           if(try(json_type(text)) = 'OBJECT', text, NULL) AS body
    FROM ride_messages
)
"""


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation outcome: 'ok' or the reason it was quarantined."""
    valid_df, invalid_df = decoding.route_messages(
        load_table(spark, data_dir, "ride_messages"), new_temp_path(spark, "routed")
    )
    return valid_df.selectExpr(
        *MESSAGE_ID_COLUMNS, "'ok' AS outcome", "payload_bytes"
    ).unionByName(
        invalid_df.selectExpr(*MESSAGE_ID_COLUMNS, "error AS outcome", "payload_bytes")
    )


MESSAGE_OUTCOMES_SQL = f"""
SELECT topic, partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'encoding'
            WHEN body IS NULL THEN 'syntax'
            WHEN list_count(body ->> ['ride_id', 'ride_status', 'latitude', 'longitude', 'passenger_count']) < 5
                THEN 'missing'
            WHEN (ride_id || ride_status || latitude || longitude || passenger_count) IS NULL THEN 'type'
            ELSE 'ok' END AS outcome,
       octet_length(payload) AS payload_bytes
FROM ({DECODED_MESSAGES_SQL})
"""


def loaded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load position messages exactly once and return the resulting table."""
    messages = stream_table(spark, data_dir, "ride_messages", costly_rows=True)
    return decoding.load_positions(
        messages, new_temp_output(spark), new_temp_table(spark, "positions")
    ).wait()


LOADED_POSITIONS_SQL = f"""
SELECT topic, partition_id, msg_offset, latitude, longitude, passenger_count, record_time
FROM ({DECODED_MESSAGES_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND passenger_count IS NOT NULL
"""


def relayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and MD5 digest of every payload forwarded to the output topic."""
    forwarded = decoding.relay_topics(
        stream_table(spark, data_dir, "ride_messages")
    ).drain(spark)
    return forwarded.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "bigint(length(payload)) AS payload_bytes",
        "md5(payload) AS payload_md5",
    )


RELAYED_MESSAGES_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset, octet_length(payload) AS payload_bytes, md5(payload) AS payload_md5
FROM ride_messages
WHERE payload IS NOT NULL
"""


def message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's header names and its 'app' and 'hop' header values."""
    return decoding.extract_headers(load_table(spark, data_dir, "ride_messages"))


MESSAGE_HEADERS_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset,
       coalesce(list_sort(list_distinct([lower(h.name) FOR h IN headers])), []) AS header_names,
       [h.content FOR h IN headers IF lower(h.name) = 'app'][-1] AS app,
       [h.content FOR h IN headers IF lower(h.name) = 'hop'][-1] AS hop
FROM ride_messages
"""


def status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride and passenger counts by status and 15-second window, decoded from the published messages."""
    return monitoring.status_windows(
        stream_table(spark, data_dir, "ride_messages", costly_rows=True)
    ).drain(spark)


STATUS_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 SECOND, record_time) AS window_start,
       time_bucket(INTERVAL 15 SECOND, record_time) + INTERVAL 15 SECOND AS window_end,
       ride_status, count(*) AS num_rides, sum(passenger_count)::BIGINT AS total_passengers
FROM ({DECODED_MESSAGES_SQL})
WHERE ride_status <> 'enroute' AND passenger_count IS NOT NULL
GROUP BY ALL
"""


def silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts for rides that were inactive for five minutes, once the stream has ended."""
    messages = stream_table(spark, data_dir, "ride_messages", costly_rows=True)
    return monitoring.inactivity_alerts(messages, ended=True).drain(spark)


SILENCE_ALERTS_SQL = f"""
SELECT ride_id, record_time AS last_seen, record_time + INTERVAL 5 MINUTE AS alert_time
FROM ({DECODED_MESSAGES_SQL})
WHERE ride_id IS NOT NULL
GROUP BY ride_id, record_time
QUALIFY (bool_or(ride_status = 'dropoff')
         OR lead(record_time) OVER (PARTITION BY ride_id ORDER BY record_time) < alert_time) IS NOT TRUE
"""


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and dropped messages for each broker partition, using per-partition watermarks."""
    messages = load_table(spark, data_dir, "ride_messages").select(
        *MESSAGE_ID_COLUMNS, "record_time"
    )
    return monitoring.audit_lateness(replay(messages, "msg_offset")).drain(spark)


LATENESS_AUDIT_SQL = """
SELECT topic, partition_id,
       count(*) FILTER (behind IS NULL OR behind < 0) AS on_time,
       count(*) FILTER (behind >= 0 AND behind < 1800) AS late,
       count(*) FILTER (behind >= 1800) AS dropped,
       max(record_time) - INTERVAL 1 MINUTE AS final_watermark
FROM (
    SELECT *, epoch(max(record_time) OVER earlier - time_bucket(INTERVAL 1 MINUTE, record_time)) - 120 AS behind
    FROM (SELECT DISTINCT topic, partition_id, msg_offset, record_time FROM ride_messages)
    WINDOW earlier AS (
        PARTITION BY topic, partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY ALL
"""


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position of each ride."""
    return tracking.last_positions(load_table(spark, data_dir, "ride_messages"))


LAST_POSITIONS_SQL = f"""
SELECT ride_id, record_time, latitude, longitude
FROM ({DECODED_MESSAGES_SQL})
WHERE ride_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY record_time DESC, latitude DESC, longitude DESC) = 1
"""


def ride_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride legs, each closed by a drop-off or five minutes of inactivity, once the stream has ended."""
    messages = stream_table(spark, data_dir, "ride_messages", costly_rows=True)
    return tracking.ride_legs(messages, ended=True).drain(spark)


RIDE_LEGS_SQL = f"""
WITH instants AS (
    SELECT ride_id, record_time, list(ride_status) AS statuses,
           CASE WHEN bool_or(ride_status = 'dropoff') THEN 'dropoff'
                WHEN (lead(record_time) OVER ride < record_time + INTERVAL 5 MINUTE) IS NOT TRUE THEN 'silence'
           END AS outcome
    FROM ({DECODED_MESSAGES_SQL})
    WHERE ride_id IS NOT NULL AND ride_status IS NOT NULL
    GROUP BY ride_id, record_time
    WINDOW ride AS (PARTITION BY ride_id ORDER BY record_time)
)
SELECT ride_id, min(record_time) AS started, max(record_time) + to_minutes(if(max(outcome) = 'silence', 5, 0)) AS ended,
       count(*) AS instants,
       array_to_string(list_sort(list_distinct(flatten(list(statuses)))), ',') AS statuses, max(outcome) AS outcome
FROM (SELECT *, count(outcome) OVER (PARTITION BY ride_id ORDER BY record_time DESC) AS leg FROM instants)
GROUP BY ride_id, leg
"""
