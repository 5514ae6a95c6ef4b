"""Tests for streaming output tables and stream replay."""

import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rillway.sources.filesystem import FileSystem
from rillway.streaming.feeds import END_OF_STREAM, replay
from rillway.streaming.output import StreamOutput
from rillway.streaming.tables import (
    BatchTable,
    PendingRowsTable,
    MergedTable,
    UpsertTable,
    read_published,
)
from tests.comparing import assert_rows_equal, collect_rows, utc
from tests.sessions import table

SCHEMA = "key string, n long"


def folders(path: Path) -> list[str]:
    return sorted(
        entry.name.rpartition("-")[0] for entry in path.iterdir() if entry.is_dir()
    )


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    initial_table = BatchTable(spark, str(tmp_path))
    with pytest.raises(LookupError):
        initial_table.read()
    initial_table.add(0, spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        initial_table.add(
            1,
            spark.range(2, 100).selectExpr(
                "if(id = 99, raise_error('lost'), id) AS id"
            ),
        )
    assert_rows_equal(read_published(spark, str(tmp_path)), [(0,), (1,)])

    resumed_table = BatchTable(spark, str(tmp_path))
    resumed_table.add(0, spark.range(2))
    resumed_table.add(1, spark.range(2, 3))
    assert_rows_equal(resumed_table.read(), [(0,), (1,), (2,)])
    assert_rows_equal(resumed_table.before(1), [(0,), (1,)])


def test_compaction_preserves_totals_and_deletes_only_current_run_directories(
    spark, tmp_path
):
    def open_table():
        merged_table = MergedTable(spark, str(tmp_path), ["key"], {"n": "sum(n)"})
        merged_table.compact_every = 2
        return merged_table

    df = table(spark, SCHEMA, [("a", 1), ("a", 1), (None, 5)])
    open_table().add(0, df)
    resumed_table = open_table()
    for batch_id in range(1, 6):
        resumed_table.add(batch_id, df)
    # The last compaction merged two batches without rewriting the directory holding the first four.
    assert folders(tmp_path) == [
        "batch_0",
        "batch_4",
        "batch_5",
        "batches_3_4",
        "batches_5_2",
    ]
    assert_rows_equal(read_published(spark, str(tmp_path)), [("a", 12), (None, 30)])
    assert_rows_equal(resumed_table.before(5), [("a", 10), (None, 25)])


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"])
    upsert_table.compact_every = 2
    upsert_table.add(
        0, table(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)])
    )
    upsert_table.add(
        1,
        table(spark, SCHEMA, [("a", 6), (None, 7), (None, 7)]),
        table(spark, "key string", [("b",)]),
    )
    assert_rows_equal(
        read_published(spark, str(tmp_path)), [("a", 6), (None, 7), (None, 7), ("c", 5)]
    )
    upsert_table.add(2, table(spark, SCHEMA, [("c", 8)]))
    upsert_table.add(3, table(spark, SCHEMA, [("b", 9)]))
    assert_rows_equal(
        upsert_table.read(), [("a", 6), (None, 7), (None, 7), ("c", 8), ("b", 9)]
    )


def test_keyed_read_pushes_down_key_range_filters(
    spark, tmp_path, hot_keys_split, capsys
):
    batch_table = BatchTable(spark, str(tmp_path), sorted_by="id")
    batch_table.add(0, spark.range(10_000).selectExpr("nullif(id, 0) AS id"))
    keys = [(3,), (9000,), (9001,), (9003,), (None,)]
    matched_df = batch_table.read(among=table(spark, "id long", keys))
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(id,9000),LessThanOrEqual(id,9003)" in plan
        and "LessThanOrEqual(id,3)" in plan
    )
    assert_rows_equal(matched_df, keys)
    for lookup_keys in ([], [(7,)]):
        assert_rows_equal(
            batch_table.read(among=table(spark, "id long", lookup_keys)), lookup_keys
        )


def test_pending_rows_are_emitted_once_and_expired_directories_are_deleted(
    spark, tmp_path
):
    pending_table = PendingRowsTable(spark, str(tmp_path), "due")
    clock_seconds = [0, 10, 20, 30]
    for batch_id, (added_seconds, due_seconds) in enumerate(
        [([5, 10, 11], [5, 10]), ([25], [11]), ([21, 31], [21, 25])]
    ):
        pending_table.add(
            batch_id,
            table(spark, "due timestamp", [(utc(second),) for second in added_seconds]),
        )
        due_df = pending_table.falling_due(
            batch_id,
            clock_seconds[batch_id] * 10**6,
            clock_seconds[batch_id + 1] * 10**6,
        )
        assert_rows_equal(due_df, [(utc(second),) for second in due_seconds])
    assert folders(tmp_path) == ["batch_1", "batch_2"]


@pytest.mark.parametrize("times_can_be_set", [True, False])
def test_replay_delivers_rows_once_in_order_with_final_heartbeat(
    spark, tmp_path, monkeypatch, times_can_be_set
):
    def set_fixed_future_mtime(fs, path, epoch_ms):
        os.utime(path.removeprefix("file:"), (2e9, 2e9))

    if not times_can_be_set:
        monkeypatch.setattr(FileSystem, "set_modified_ms", set_fixed_future_mtime)
    df = spark.range(300).selectExpr("timestamp_seconds(id * 37 % 100) AS arrival_time")
    output = StreamOutput(str(tmp_path / "out"))
    batches = []
    for _ in range(2):
        stream = replay(df, folder=str(tmp_path / "replay"), min_batches=4).select(
            "arrival_time"
        )
        output.each_batch(
            stream, lambda batch_df, _: batches.append(sorted(collect_rows(batch_df)))
        ).awaitTermination()
    assert len(batches) == 4
    assert [time for batch in batches for (time,) in batch] == [
        utc(n // 3) for n in range(300)
    ] + [END_OF_STREAM]
    assert not list(tmp_path.rglob("_spark_metadata"))
    with pytest.raises(ValueError, match="has changed"):
        replay(df.union(df), folder=str(tmp_path / "replay"))
