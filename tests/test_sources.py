"""Tests for lossless round trips through files, catalog tables and a database."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rillway.functions.times import SECOND
from rillway.sources import files, formats, generators, messages, text
from rillway.sources.catalog import WriteMode, LoadRejectedError, new_temp_table
from tests.comparing import assert_rows_equal, collect_rows, utc
from tests.sessions import override_settings, table

# Synthetic strings that file formats tend to drop or alter.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r",
    "\r\n",
    "\ttab",
]
EDGE_CASE_STRINGS += [
    "<b>&amp;</b> ]]>",
    "%41",
    "%",
    "a+b",
    "#x",
    "null",
    "\\N",
    "\0\x01",
    "\ufeffmark",
    "\x85\u2028",
    "ß📦",
]


@pytest.fixture(scope="module")
def awkward(spark):
    timestamps = [utc(1710037800.123456), utc(-0.000001), None]
    doubles = [0.1, -1e300, None]
    rows = [
        (value, n - 3, timestamps[n % 3], doubles[n % 3], date(2024, 2, 29))
        for n, value in enumerate(EDGE_CASE_STRINGS)
    ]
    return table(
        spark, "text string, id long, time timestamp, x double, day date", rows
    )


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_file_format_round_trip_is_lossless(spark, awkward, tmp_path, file_format):
    df = awkward.withColumn(
        "x", F.when(F.col("id") == 0, math.nan).otherwise(F.col("x"))
    )
    path = str(tmp_path / "rows")
    formats.export_rows(df, path, file_format)
    assert_rows_equal(
        formats.import_rows(spark, path, file_format, df.schema), collect_rows(df)
    )
    with pytest.raises(AnalysisException):
        formats.export_rows(df, path, file_format)


def test_catalog_load_enforces_create_flag_write_mode_and_schema(spark):
    target = new_temp_table(spark, "loads")
    schema = "id long, name string"
    first_df, second_df = (
        table(spark, "name string, id long", [row]) for row in (("one", 1), ("two", 2))
    )
    with pytest.raises(LoadRejectedError, match="may not be created"):
        target.load(first_df, schema, WriteMode.APPEND, create=False)
    target.load(first_df, schema, WriteMode.REQUIRE_EMPTY)
    with pytest.raises(LoadRejectedError, match="not empty"):
        target.load(second_df, schema, WriteMode.REQUIRE_EMPTY)
    with pytest.raises(LoadRejectedError, match="columns"):
        target.load(second_df.drop("name"), schema, WriteMode.TRUNCATE)
    assert_rows_equal(
        target.load(second_df, schema, WriteMode.APPEND), [(1, "one"), (2, "two")]
    )
    assert_rows_equal(target.load(second_df, schema, WriteMode.TRUNCATE), [(2, "two")])


def test_line_numbers_and_offsets_do_not_depend_on_splits(spark, tmp_path):
    lines = [
        "" if n % 7 == 0 else "ü" * (n % 40) + "\r" * (n % 2) for n in range(1, 300)
    ]
    contents = {
        "plain.txt": "\n".join(lines) + "\n",
        "marked.txt": "\ufeff" + "\n".join(lines),
    }
    expected = []
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
        offset = 3 if name == "marked.txt" else 0
        for line_number, line in enumerate(lines, start=1):
            expected.append((name, line_number, offset, line, len(content.encode())))
            offset += len(line.encode()) + 1
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        lines_df = text.read_lines_with_context(spark, f"{tmp_path}/*.txt")
    assert_rows_equal(
        lines_df.withColumn("path", F.substring_index("path", "/", -1)), expected
    )


@pytest.mark.parametrize(
    "read", [text.read_lines, text.read_lines_with_context, files.match_files]
)
def test_unmatched_glob_raises_unless_allow_empty(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, f"{tmp_path}/*.txt")
    assert read(spark, f"{tmp_path}/*.txt", allow_empty=True).count() == 0


def test_read_lines_infers_compression_from_extension(spark, tmp_path):
    text.write_lines(
        spark.range(3),
        F.col("id").cast("string"),
        str(tmp_path / "lines"),
        compression="gzip",
    )
    assert_rows_equal(
        text.read_lines(spark, f"{tmp_path}/lines/*.gz"), [("0",), ("1",), ("2",)]
    )


def test_sharded_write_lists_one_file_per_shard(spark, tmp_path):
    manifest = collect_rows(
        files.write_sharded(
            spark.range(-20, 20), str(tmp_path / "shards"), 5, "id", "json"
        )
    )
    assert sorted(shard for shard, _, _ in manifest) == [0, 1, 2, 3, 4]
    for _, path, size in manifest:
        content = Path(path.removeprefix("file:")).read_bytes()
        assert (len(content), content.count(b"\n")) == (size, 8)


def test_kafka_headers_round_trip_and_header_map_keeps_last_value_per_key(spark):
    schema = "offset long, topic string, partition int, headers array<struct<key: string, value: binary>>"
    headers = [("App", b"x"), ("hop", b"1"), ("APP", None), (None, b"nameless")]
    record = (5, "t", 0, headers, b"k", b"v", utc(0))
    kafka_df = table(
        spark, f"{schema}, key binary, value binary, timestamp timestamp", [record]
    )
    messages_df = messages.from_kafka(kafka_df)
    assert messages_df.select(messages.headers_to_map("headers")).first()[0] == {
        "app": None,
        "hop": "1",
    }
    assert_rows_equal(
        messages.to_kafka(messages_df, "t"),
        collect_rows(kafka_df.select("topic", "key", "value", "headers")),
    )


def test_generate_ticks_handles_long_and_empty_intervals(spark):
    intervals_df = table(
        spark,
        "id int, a timestamp, b timestamp",
        [(1, utc(0), utc(50_001)), (2, utc(5), utc(4))],
    )
    ticks_df = generators.generate_ticks(intervals_df, "a", "b", 2 * SECOND)
    assert_rows_equal(
        ticks_df.select("id", F.unix_seconds("tick")),
        [(1, second) for second in range(0, 50_001, 2)],
    )
