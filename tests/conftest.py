"""Shared fixtures for the Spark session and sample data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from rillway.plans.skew import MIN_BYTES_SETTING, MIN_ROWS_SETTING
from tests.sessions import Scan, build_local_session, get_file_scans, override_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_local_session()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def hot_keys_split(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key thresholds, disable automatic broadcast joins and split chunks into multiple Arrow batches."""
    skew_settings = {
        MIN_BYTES_SETTING: 0,
        MIN_ROWS_SETTING: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    with override_settings(spark, skew_settings):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "split keys":
        request.getfixturevalue("hot_keys_split")


@pytest.fixture
def scans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[Scan]:
    """Record, in order, the file scans in the plan of every DataFrame written or collected as Arrow during a test."""
    recorded_scans = []
    dataframe_cls = type(spark.range(0))

    def record_scans(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            recorded_scans.extend(get_file_scans(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(record_scans(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(dataframe_cls, "toArrow", record_scans(dataframe_cls.toArrow))
    return recorded_scans
