"""Export results to files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillway.functions.text import to_delimited_string
from rillway.operators.frames import union_with_label
from rillway.operators.matrices import multiply_by_power
from rillway.sources.files import write_sharded
from rillway.sources.formats import FORMATS, export_rows, import_rows
from rillway.sources.text import read_lines, write_lines


def export_catalogue(
    auctions: DataFrame, output: str, formats: Sequence[str] = tuple(FORMATS)
) -> DataFrame:
    """Write the auction catalogue as compressed files, one folder per format, and return the rows read back from each."""
    catalogue = auctions.select(
        "id", "item_name", "description", "reserve", "date_time"
    )
    for fmt in formats:
        export_rows(catalogue, f"{output}/{fmt}", fmt)
    dfs_by_format = {
        fmt: import_rows(
            catalogue.sparkSession, f"{output}/{fmt}", fmt, catalogue.schema
        )
        for fmt in formats
    }
    return union_with_label(dfs_by_format, "file_format")


def export_shards(auctions: DataFrame, output: str, shards: int = 16) -> DataFrame:
    """Write the auctions as JSON Lines into a fixed number of shards by ID, and list the files with their sizes."""
    return write_sharded(auctions, output, shards, "id", "json")


def export_matrix_power(
    matrix: DataFrame, vector: DataFrame, output: str, exponent: int = 10
) -> DataFrame:
    """Multiply a vector by a power of a sparse matrix, and write the product as ``index: entry`` lines."""
    write_lines(
        multiply_by_power(matrix, vector, exponent),
        to_delimited_string("row_id", "entry", delimiter=": "),
        output,
    )
    return read_lines(matrix.sparkSession, output).selectExpr(
        "bigint(split_part(line, ': ', 1)) AS row_id",
        "double(split_part(line, ': ', 2)) AS entry",
    )
