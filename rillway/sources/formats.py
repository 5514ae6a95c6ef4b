"""Read and write tables as CSV, JSON, XML, Avro and Parquet files.

``write_csv`` and ``read_csv`` use standard CSV for interoperability with other tools. ``export_rows`` and
``import_rows`` prioritize a lossless round trip.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}
_ESCAPE_PREFIX = "%"
_NEEDS_ESCAPE_PATTERN = r"\A(?:[% ]|\z)|[\p{Cc}\p{Zl}\x{FEFF}\x{FFFE}\x{FFFF}]| \z"


@dataclass(frozen=True)
class FileFormat:
    """Spark reader and writer settings for a file format."""

    provider: str
    compression: str
    options: dict[str, str] = field(default_factory=dict)
    keeps_all_text: bool = True


FORMATS = {
    "csv": FileFormat(
        "csv", "gzip", {**_CSV_OPTIONS, **TIMESTAMP_OPTIONS}, keeps_all_text=False
    ),
    "json": FileFormat("json", "gzip", TIMESTAMP_OPTIONS),
    "xml": FileFormat(
        "xml", "gzip", {"rowTag": "row", **TIMESTAMP_OPTIONS}, keeps_all_text=False
    ),
    # Use the class name, which works even without the optional package that registers the short name.
    "avro": FileFormat("org.apache.spark.sql.avro.AvroFileFormat", "deflate"),
    "parquet": FileFormat("parquet", "zstd"),
}


def write_csv(rows: DataFrame, path: str, **options: str) -> None:
    """Write RFC 4180 CSV with a header into a new folder."""
    rows.write.options(**{**_CSV_OPTIONS, **TIMESTAMP_OPTIONS, **options}).csv(path)


def read_csv(
    spark: SparkSession, pattern: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files, validating their headers against ``schema``. A malformed record fails the job.

    Empty fields are read as null. Quoted line breaks require ``multiLine="true"``, which makes files non-splittable.
    """
    strict_options = {"enforceSchema": "false", "mode": "FAILFAST", "timeZone": "UTC"}
    return (
        spark.read.options(**{**_CSV_OPTIONS, **strict_options, **options})
        .schema(schema)
        .csv(pattern)
    )


def export_rows(
    rows: DataFrame,
    path: str,
    file_format: str,
    compression: str | None = None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write compressed files into a new folder that ``import_rows`` can read back losslessly.

    CSV and XML don't reliably preserve empty strings, leading or trailing spaces, or control characters. In those
    formats, affected top-level strings are URL-encoded and prefixed with ``%``, which also keeps records on one line.
    """
    format_spec = FORMATS[file_format]
    if not format_spec.keeps_all_text:
        rows = rows.withColumns(
            {
                name: _escape_text(F.col(name))
                for name in _get_string_columns(rows.schema)
            }
        )
    write_options = {
        **format_spec.options,
        "compression": compression or format_spec.compression,
        **options,
    }
    rows.write.format(format_spec.provider).options(**write_options).save(
        path, partitionBy=list(partition_by) or None
    )


def import_rows(
    spark: SparkSession, pattern: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``export_rows`` using an explicit schema. A malformed record fails the job."""
    format_spec = FORMATS[file_format]
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (
        spark.read.format(format_spec.provider)
        .options(**format_spec.options, mode="FAILFAST")
        .schema(schema)
        .load(pattern)
    )
    if not format_spec.keeps_all_text:
        df = df.withColumns(
            {name: _unescape_text(F.col(name)) for name in _get_string_columns(schema)}
        )
    return df.select(*schema.names)


def _get_string_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if isinstance(column.dataType, StringType)]


def _escape_text(text: Column) -> Column:
    return F.when(
        text.rlike(_NEEDS_ESCAPE_PATTERN),
        F.concat(F.lit(_ESCAPE_PREFIX), F.url_encode(text)),
    ).otherwise(text)


def _unescape_text(text: Column) -> Column:
    return F.when(
        text.startswith(_ESCAPE_PREFIX), F.url_decode(F.substr(text, F.lit(2)))
    ).otherwise(text)
