"""Tests for joins, lookups and matrix products."""

import random
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rillway.functions.times import SECOND
from rillway.operators import joins
from rillway.operators.lookups import LookupStore, lookup_join
from rillway.operators.matrices import multiply_by_power
from rillway.operators.windows import sliding_windows
from rillway.plans.skew import add_salt, find_hot_keys, skew_join
from rillway.sources.sorted_files import SortedFiles
from tests.comparing import assert_rows_equal, collect_rows, utc
from tests.sessions import override_settings, table

SKEWED_ROWS = [
    (key, n) for n, key in enumerate([1] * 200 + [None] * 100 + [9] * 90 + [2, 3, 3])
]
LOOKUP_ROWS = [(1, "one"), (1, "uno"), (2, None), (4, "four"), (None, "none")]


@pytest.fixture(scope="module")
def sides(spark):
    return table(spark, "key long, n long", SKEWED_ROWS), table(
        spark, "key long, name string", LOOKUP_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(sides, hot_keys_split, how):
    skewed_df, lookup_df = sides
    assert_rows_equal(
        skew_join(skewed_df, lookup_df, ["key"], how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_only_hot_keys_are_salted(sides, hot_keys_split):
    skewed_df, _ = sides
    salt_counts = (
        add_salt(skewed_df, find_hot_keys(skewed_df, ["key"]))
        .groupBy("key")
        .agg(F.count_distinct("_salt"))
    )
    assert_rows_equal(salt_counts, [(1, 3), (None, 3), (9, 3), (2, 1), (3, 1)])


def test_left_join_applies_defaults_only_to_unmatched_rows(sides):
    skewed_df, lookup_df = sides
    joined_df = joins.left_join_with_defaults(
        skewed_df.filter("key IN (2, 3)"), lookup_df, ["key"], {"name": "?"}
    )
    assert_rows_equal(joined_df.select("key", "name"), [(2, None), (3, "?"), (3, "?")])


def test_co_group_keeps_null_and_unmatched_keys(sides):
    skewed_df, lookup_df = sides
    grouped_df = joins.co_group(["key"], many=skewed_df, few=lookup_df).agg(
        F.count("many"), F.max("few.name")
    )
    matched_rows = [(1, 200, "uno"), (None, 100, "none"), (2, 1, None)]
    assert_rows_equal(
        grouped_df, [*matched_rows, (9, 90, None), (3, 2, None), (4, 0, "four")]
    )


def test_windowed_side_join_uses_latest_window_containing_max_timestamp(spark):
    main_df = table(spark, "window_end timestamp", [(utc(10),), (utc(11),), (utc(40),)])
    side_df = table(
        spark,
        "window_start timestamp, x int",
        [(utc(0), 0), (utc(5), 5), (utc(10), 10)],
    )
    joined_df = joins.join_windowed_side(
        main_df, side_df, sliding_windows(10 * SECOND, 5 * SECOND)
    )
    assert_rows_equal(
        joined_df.select("window_end", "x"),
        [(utc(10), 5), (utc(11), 10), (utc(40), None)],
    )


def test_as_of_join_selects_highest_strictly_earlier_version(spark, either_plan):
    rng = random.Random(6)
    facts = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.randint(0, 30)) for _ in range(200)
    ]
    versions = [
        (rng.choice([1, 1, 2, None]), rng.randint(5, 30), number)
        for number in range(25)
    ] + [(1, None, -1)]
    joined_df = joins.join_as_of(
        table(spark, "key int, time int", facts),
        "time",
        table(spark, "key int, since int, number int", versions),
        "since",
        ["key"],
        "number",
        "version",
    )

    def get_effective_version(key, time):
        earlier_versions = [
            n
            for k, since, n in versions
            if key and k == key and (since is None or since < time)
        ]
        return max(earlier_versions, default=None)

    assert_rows_equal(
        joined_df.select("key", "time", "version.number"),
        [(*fact, get_effective_version(*fact)) for fact in facts],
    )


def test_lookup_store_is_set_up_queried_once_per_key_and_torn_down(spark, tmp_path):
    log_dir = str(tmp_path)
    store_schema = DataType.fromDDL("key long, copy long")

    class RecordingStore(LookupStore):
        schema = store_schema

        def setup(self):
            self.asked = []

        def fetch(self, shard, keys):
            assert len(keys) <= 2
            self.asked += keys.to_pylist()
            for key in keys.to_pylist():
                yield pa.record_batch(
                    {"key": np.full(key, key), "copy": np.arange(key)}
                )

        def teardown(self):
            Path(log_dir, uuid4().hex).write_text(" ".join(map(str, self.asked)))

    df = table(
        spark,
        "key long, tag string",
        [(0, "a"), (1, "b"), (2, "c"), (2, "d"), (3, "e"), (None, "f")],
    )
    joined_df = lookup_join(df, "key", RecordingStore(), keys_per_call=2)
    assert_rows_equal(
        joined_df,
        [(key, copy, tag) for key, tag in collect_rows(df) for copy in range(key or 0)],
    )
    assert sorted(
        key for log in tmp_path.iterdir() for key in log.read_text().split()
    ) == ["0", "1", "2", "3"]


def test_sorted_files_lookup_handles_key_spanning_multiple_files(
    spark, sides, tmp_path
):
    skewed_df, lookup_df = sides
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = SortedFiles.write(skewed_df, "key", "n", str(tmp_path / "a store"))
    assert len(list(store.locate(pa.array([1])))) > 1
    assert_rows_equal(
        lookup_join(lookup_df, "key", store),
        collect_rows(skewed_df.join(lookup_df, "key")),
    )


@pytest.mark.parametrize("exponent", [0, 6])
def test_matrix_power_matches_numpy(spark, either_plan, exponent):
    rng = np.random.default_rng(7)
    dense = rng.random((20, 20)) * (rng.random((20, 20)) < 0.1)
    dense[:, 0], dense[5], vector = 0.3, 0, rng.random(20)
    entries = [
        (row, column, dense[row, column])
        for row, column in zip(*dense.nonzero(), strict=True)
    ]
    matrix_df = table(spark, "row_id long, column_id long, value double", entries)
    product_df = multiply_by_power(
        matrix_df,
        table(spark, "row_id long, entry double", enumerate(vector)),
        exponent,
    )
    assert_rows_equal(
        product_df,
        enumerate((np.linalg.matrix_power(dense, exponent) @ vector).tolist()),
    )
