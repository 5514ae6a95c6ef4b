"""Tests for results and metrics when tasks fail partway through and are retried."""

import pytest

from rillway.jobs.ledger import queries
from rillway.operators.ordered import add_row_numbers
from rillway.plans.skew import skew_join
from tests.comparing import assert_rows_equal
from tests.sessions import fail_first_attempt

pytestmark = pytest.mark.usefixtures("hot_keys_split")


def test_hot_key_splitting_and_salting_preserve_duplicate_rows_on_retry(spark):
    duplicates_df = fail_first_attempt(
        spark.range(0, 400, 1, 2).selectExpr("id * 0 AS key")
    )
    assert_rows_equal(
        add_row_numbers(duplicates_df, ["key"], ["key"], "n"),
        [(0, n) for n in range(1, 401)],
    )
    assert_rows_equal(
        skew_join(duplicates_df, spark.range(1).toDF("key"), ["key"]), [(0,)] * 400
    )
