"""Create, read and load Spark catalog tables with explicit write modes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession

from rillway.plans.lineage import new_temp_path
from rillway.session import override_setting
from rillway.sources.filesystem import FileSystem


class WriteMode(Enum):
    """How a load handles existing rows in the target table."""

    APPEND = "append"
    TRUNCATE = "truncate"
    REQUIRE_EMPTY = "require_empty"


class LoadRejectedError(Exception):
    """Raised when a load fails validation, before any data is written."""


@dataclass(frozen=True)
class CatalogTable:
    """A named catalog table. If ``location`` is set, the table is external and dropping it keeps its files."""

    name: str
    location: str | None = None
    file_format: str = "parquet"

    def located(self, default_location: str) -> "CatalogTable":
        """Return a copy that uses ``default_location`` if no location is set."""
        return replace(self, location=self.location or default_location)

    def create(
        self, spark: SparkSession, schema: str, partition: str | None = None
    ) -> None:
        """Create the table if it doesn't exist. ``partition`` names an additional bigint partition column."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER({_quote_sql_string(self.name)}) ({schema}) USING {self.file_format}",
            f"PARTITIONED BY ({partition} bigint)" if partition else "",
            _resolve_location(spark, self.location) if self.location else "",
        ]
        spark.sql(" ".join(clauses))

    def add_partitions(
        self, spark: SparkSession, partition: str, locations: Mapping[int, str]
    ) -> None:
        """Register fully written folders as partitions in a single idempotent statement."""
        partition_specs = [
            f"PARTITION ({partition} = {value:d}) {_resolve_location(spark, path)}"
            for value, path in locations.items()
        ]
        if partition_specs:
            spark.sql(
                f"ALTER TABLE IDENTIFIER({_quote_sql_string(self.name)}) ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, picking up data written by other sessions and streams."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def load(
        self, df: DataFrame, schema: str, mode: WriteMode, create: bool = True
    ) -> DataFrame:
        """Write ``df``, matching columns by name, and return the full table. ``schema`` applies only to a new table."""
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.name):
            if not create:
                raise LoadRejectedError(
                    f"table {self.name} doesn't exist and may not be created"
                )
            self.create(spark, schema)
        target_df = spark.table(self.name)
        if sorted(df.columns) != sorted(target_df.columns):
            raise LoadRejectedError(
                f"table {self.name} has the columns {target_df.columns}, not {df.columns}"
            )
        if mode is WriteMode.REQUIRE_EMPTY and not target_df.isEmpty():
            raise LoadRejectedError(f"table {self.name} is not empty")
        df.select(*target_df.columns).write.insertInto(
            self.name, overwrite=mode is WriteMode.TRUNCATE
        )
        return spark.table(self.name)

    def replace_partitions(
        self, df: DataFrame, schema: str, partition: str, partition_value: Column
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table.

        ``partition_value`` is an integer expression that determines each row's partition.
        """
        spark = df.sparkSession
        if not spark.catalog.tableExists(self.name):
            self.create(spark, schema, partition)
            if self.location and FileSystem(spark, self.location).exists(self.location):
                # An in-memory catalog doesn't retain partition metadata from previous runs.
                spark.catalog.recoverPartitions(self.name)
        with override_setting(
            spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            df.withColumn(partition, partition_value).select(
                *spark.table(self.name).columns
            ).write.insertInto(self.name, True)
        return self.read(spark).drop(partition)


def new_temp_table(spark: SparkSession, prefix: str) -> CatalogTable:
    """Return a uniquely named external table whose files are deleted when the application exits."""
    location = new_temp_path(spark, prefix)
    return CatalogTable(location.rpartition("/")[2].replace("-", "_"), location)


def _resolve_location(spark: SparkSession, path: str) -> str:
    """Build a ``LOCATION`` clause with a fully qualified path.

    Unlike readers and writers, the catalog would resolve a relative path against the warehouse directory.
    """
    return f"LOCATION {_quote_sql_string(FileSystem(spark, path).qualified(path))}"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
