"""Match files by glob pattern, and write shards and per-destination folders."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column


def read_matching_files(
    reader: DataFrameReader, pattern: str, allow_empty: bool = False
) -> DataFrame:
    """Load the files matching ``pattern``. If none match, return an empty DataFrame if ``allow_empty``, else raise."""
    try:
        return reader.load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if allow_empty:
            return reader.load([])
        raise FileNotFoundError(f"no file matches {pattern}") from error


def match_files(
    spark: SparkSession, pattern: str, allow_empty: bool = False
) -> DataFrame:
    """Return one row per non-empty matching file, with ``path``, ``file_bytes``, ``modified`` and ``content``.

    Files are only opened if ``content`` is used.
    """
    files_df = read_matching_files(
        spark.read.format("binaryFile"), pattern, allow_empty
    )
    return files_df.withColumnsRenamed(
        {"length": "file_bytes", "modificationTime": "modified"}
    )


def list_files(
    spark: SparkSession, pattern: str, allow_empty: bool = False
) -> DataFrame:
    """Return the path, size and modification time of each non-empty file matching ``pattern``."""
    return match_files(spark, pattern, allow_empty).drop("content")


def write_sharded(
    df: DataFrame, path: str, num_shards: int, shard_key: ColumnOrName, file_format: str
) -> DataFrame:
    """Write one file per non-empty shard under ``shard=<n>``, using the integer ``shard_key`` modulo ``num_shards``.

    Return the ``shard``, ``path`` and ``file_bytes`` of each file written.
    """
    sharded_df = df.withColumn(
        "shard", F.pmod(as_column(shard_key), F.lit(num_shards)).cast("int")
    )
    sharded_df.repartitionById(num_shards, "shard").write.format(
        file_format
    ).partitionBy("shard").save(path)
    files_df = list_files(df.sparkSession, f"{path}/shard=*", allow_empty=True)
    shard = F.regexp_extract("path", r"/shard=(\d+)/[^/]+$", 1).try_cast("int")
    return files_df.select(shard.alias("shard"), "path", "file_bytes")


def encode_folder_name(destination: ColumnOrName) -> Column:
    """URL-encode a non-empty string as a folder name that any file system accepts. Reverse with ``url_decode``."""
    return F.url_encode(destination)
