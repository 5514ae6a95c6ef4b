"""Strict JSON object parsing.

Spark's parsers are lenient: they ignore trailing text after the first value and can coerce numbers to strings.
Message validation must reject both, so fields are parsed as variants and extracted only if their type matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column, prevent_filter_pushdown

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def try_decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def parse_json_object(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of variants, or null unless the text is exactly one JSON object.

    Returns a single-row generator. The text is parsed as the first element of a two-element array. The second is a
    sentinel holding the text's hash, which only ends up at index 1 if nothing but whitespace follows the object.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    parsed = F.from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _seal: variant>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(F.get(pair, 1)["_seal"], "$", "long") == sentinel,
            F.get(pair, 0),
        )

    return prevent_filter_pushdown(F.transform(F.array(parsed), unwrap_if_valid)[0])


def is_present(value: ColumnOrName) -> Column:
    """Return whether the field exists and is not JSON null."""
    return as_column(value).isNotNull() & ~F.is_variant_null(value)


def _cast_variant_if_type(
    value: ColumnOrName, type_pattern: str, target_type: str
) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(f"^({type_pattern})"),
        F.try_variant_get(value, "$", target_type),
    )


def json_string(value: ColumnOrName) -> Column:
    """Return the field as a string if it is a JSON string, otherwise null."""
    return _cast_variant_if_type(value, "STRING", "string")


def json_number(value: ColumnOrName) -> Column:
    """Return the field as a double if it is a JSON number, otherwise null."""
    return _cast_variant_if_type(value, "BIGINT|DECIMAL|DOUBLE", "double")


def json_int(value: ColumnOrName) -> Column:
    """Return the field as an int if it is a JSON integer (no fraction or exponent) within 32 bits, otherwise null."""
    return _cast_variant_if_type(value, "BIGINT", "int")
