"""Read and write Parquet tables, each stored as a file or directory named ``<name>.parquet``."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillway.sources.filesystem import FileSystem


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def get_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return the table's schema. Inference runs a Spark job, so the result is cached until the table is modified."""
    return _read_schema_cached(spark, path, FileSystem(spark, path).modified_ms(path))


@lru_cache(maxsize=256)
def _read_schema_cached(spark: SparkSession, path: str, modified_ms: int) -> StructType:
    return spark.read.parquet(path).schema


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``."""
    return spark.read.schema(get_parquet_schema(spark, path)).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name))


def write_table(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if ``path`` already exists."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
