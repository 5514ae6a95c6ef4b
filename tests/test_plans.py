"""Tests for intermediate data storage and query plans."""

from pathlib import Path

import pyarrow as pa
import pytest

from rillway.jobs.auctions import queries as auctions
from rillway.jobs.reports import queries as reports
from rillway.jobs.taxi import queries as taxi
from rillway.plans.chunks import coalesce_batches
from rillway.plans.lineage import CHECKPOINT_SETTING, materialize, temp_table_scope
from rillway.plans.sizing import broadcast_if_small, prevent_oversized_broadcast
from tests.comparing import assert_rows_equal
from tests.sessions import override_settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get(CHECKPOINT_SETTING, "rillway-") in path
        for path in materialized_df.inputFiles()
    )


def test_temp_table_scope_removes_only_its_own_tables(spark):
    def create_materialized_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_file = create_materialized_file()
    with temp_table_scope():
        scoped_file = create_materialized_file()
        assert scoped_file.exists()
    assert (
        unscoped_file.exists()
        and not scoped_file.exists()
        and create_materialized_file().exists()
    )


def test_broadcast_if_small_respects_threshold(spark, plan_of):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        for num_rows, expect_broadcast in ((10, True), (10_000, False)):
            joined_df = spark.range(10**9).join(
                broadcast_if_small(spark.range(num_rows)), "id"
            )
            assert ("Broadcast" in plan_of(joined_df)) == expect_broadcast


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark, plan_of):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100_000}):
        for num_rows, expect_broadcast in ((10, True), (10_000, False)):
            joined_df = spark.range(10**9).join(
                prevent_oversized_broadcast(materialize(spark.range(num_rows))), "id"
            )
            assert ("Broadcast" in plan_of(joined_df)) == expect_broadcast


def test_report_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(reports.high_returners(spark, tiny_dir), "formatted")
    assert (
        "EqualTo(l_returnflag,R)" in plan
        and "GreaterThanOrEqual(l_shipdate,2000-01-01" in plan
    )
    assert "l_discount" not in plan


def test_moving_statistics_use_single_shuffle_without_hot_keys(
    spark, tiny_dir, plan_of
):
    assert plan_of(auctions.moving_statistics(spark, tiny_dir)).count("Exchange") == 1


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(taxi.trip_samples(spark, tiny_dir))


def test_coalesce_batches_limits_table_size():
    batch = pa.record_batch({"number": range(10_000)})
    tables = list(coalesce_batches(iter([batch] * 300)))
    assert sum(table.num_rows for table in tables) == 3_000_000
    assert max(table.nbytes for table in tables) < 5_000_000
