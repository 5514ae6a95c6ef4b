"""Read and write text files with one record per line. On read, compression is inferred from the file extension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column
from rillway.plans.lineage import materialize
from rillway.sources.files import read_matching_files

_BYTE_ORDER_MARK = "\ufeff"
_BYTE_ORDER_MARK_BYTES = len(_BYTE_ORDER_MARK.encode())
# monotonically_increasing_id() starts each task's row IDs at a multiple of this value.
_ROW_IDS_PER_TASK = 1 << 33


def read_lines(
    spark: SparkSession,
    pattern: str,
    separator: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Read text files into a ``line`` column. Without a ``separator``, lines are split on LF, CR or CRLF."""
    reader = spark.read.format("text").options(
        **({"lineSep": separator} if separator else {})
    )
    return read_matching_files(reader.schema("line string"), pattern, allow_empty)


def write_lines(
    df: DataFrame,
    line_col: ColumnOrName,
    path: str,
    separator: str = "\n",
    compression: str = "none",
) -> None:
    """Write one line per row to a new directory.

    Readers strip a leading byte order mark (BOM), so an extra one is prepended if a file's first line starts with one.
    """
    lines_df = df.select(
        as_column(line_col).alias("line"),
        F.monotonically_increasing_id().alias("serial"),
    )
    needs_bom = (F.col("serial") % _ROW_IDS_PER_TASK == 0) & F.startswith(
        "line", F.lit(_BYTE_ORDER_MARK)
    )
    output_df = lines_df.select(
        F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "line")).otherwise(
            F.col("line")
        )
    )
    output_df.write.option("maxRecordsPerFile", 0).text(
        path, compression=compression, lineSep=separator
    )


def read_lines_with_context(
    spark: SparkSession, pattern: str, allow_empty: bool = False
) -> DataFrame:
    """Read LF-delimited lines with ``path``, 1-based ``line_number``, 0-based ``byte_offset`` and ``file_bytes``.

    Large files are read in multiple splits. Line positions are computed per split and added to the split's offset, so
    no task has to hold a whole file. Lines are materialized first because two scans may split a file differently.
    """
    raw_df = read_matching_files(
        spark.read.format("text").option("lineSep", "\n").schema("line string"),
        pattern,
        allow_empty,
    )
    lines_df = materialize(
        raw_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_size AS file_bytes",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "octet_length(line) + 1 AS bytes",
            "line",
        )
    )
    file_window = Window.partitionBy("path").orderBy("split")
    # The reader strips the BOM, so infer it from the missing bytes (one fewer if the file has no trailing newline).
    missing_bytes = F.col("file_bytes") - F.sum("bytes").over(
        Window.partitionBy("path")
    )
    has_bom = missing_bytes.between(_BYTE_ORDER_MARK_BYTES - 1, _BYTE_ORDER_MARK_BYTES)
    split_offsets_df = (
        lines_df.groupBy("path", "file_bytes", "split")
        .agg(F.count("*").alias("lines"), F.sum("bytes").alias("bytes"))
        .select(
            "path",
            "split",
            (F.sum("lines").over(file_window) - F.col("lines")).alias("lines_before"),
            (
                F.sum("bytes").over(file_window)
                - F.col("bytes")
                + has_bom.cast("int") * _BYTE_ORDER_MARK_BYTES
            ).alias("bytes_before"),
        )
    )
    split_window = (
        Window.partitionBy("path", "split")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines_df.join(split_offsets_df, ["path", "split"]).select(
        "path",
        (F.col("lines_before") + F.row_number().over(split_window)).alias(
            "line_number"
        ),
        (
            F.col("bytes_before") + F.sum("bytes").over(split_window) - F.col("bytes")
        ).alias("byte_offset"),
        "line",
        "file_bytes",
    )
