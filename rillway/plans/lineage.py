"""Store intermediate data in the cluster's shared checkpoint folder, where it survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rillway.session import is_local_master
from rillway.sources.filesystem import FileSystem, OwnFolder
from rillway.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_roots: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "short_lived", default=None
)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Its contents are deleted when the application exits."""
    return _new_temp_folder(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing a temporary table.

    Unlike a checkpoint, a table retains size statistics and supports pruning.
    """
    folder = _new_temp_folder(rows.sparkSession, "rows")
    if (scoped_folders := _scoped_folders.get()) is not None:
        scoped_folders.append(folder)
    return write_table(rows, folder.path)


@contextmanager
def temp_table_scope() -> Iterator[None]:
    """On exit, delete the tables materialized in this context so that long-running streams don't accumulate them."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within this context for reuse across multiple outputs. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_temp_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    shared_folder = _get_shared_folder(spark)
    fs = FileSystem(spark, shared_folder)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _temp_roots:
        root = fs.new_folder(shared_folder, "rillway")
        root.remove_at_exit()
        _temp_roots[cache_key] = root.path
    return fs.new_folder(_temp_roots[cache_key], prefix)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_master(spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="rillway-")
