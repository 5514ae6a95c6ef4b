"""Schema transformations: renaming, nesting and dropping fields, and casting with validation."""

import re
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rillway.functions.columns import as_column
from rillway.functions.numbers import is_finite
from rillway.operators.routing import RoutedRows, route_errors

# Ordered from narrowest to widest: each type covers the range of those before it.
_NUMERIC_TYPES = [
    ByteType(),
    ShortType(),
    IntegerType(),
    LongType(),
    FloatType(),
    DoubleType(),
]
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_NESTED_TYPES = (StructType, ArrayType, MapType)

# Maps each output field to a source field path, an expression, or a nested layout that becomes a struct.
Layout = Mapping[str, "ColumnOrName | Layout"]


class SchemaError(ValueError):
    """Raised when a conversion fails schema validation, before any data is read."""


def reshape(df: DataFrame, layout: Layout) -> DataFrame:
    """Select, rename and nest fields according to ``layout``, dropping all others."""

    def build_column(source: "ColumnOrName | Layout") -> Column:
        if isinstance(source, Mapping):
            return F.struct(
                *[build_column(child).alias(name) for name, child in source.items()]
            )
        if isinstance(source, str) and source not in _flatten_schema(df.schema):
            raise SchemaError(f"unknown field: {source}")
        return as_column(source)

    return df.select(
        *[build_column(source).alias(name) for name, source in layout.items()]
    )


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by joining its path with ``separator``."""
    leaf_paths = [
        path
        for path, dtype in _flatten_schema(df.schema).items()
        if not isinstance(dtype, StructType)
    ]
    return df.select(
        *[F.col(path).alias(path.replace(".", separator)) for path in leaf_paths]
    )


def rename_fields(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply ``rename`` to every field name, including nested fields."""

    def rename_nested(dtype: DataType) -> DataType:
        if isinstance(dtype, StructType):
            return StructType(
                [
                    StructField(rename(field.name), rename_nested(field.dataType))
                    for field in dtype
                ]
            )
        if isinstance(dtype, MapType):
            return MapType(rename_nested(dtype.keyType), rename_nested(dtype.valueType))
        return (
            ArrayType(rename_nested(dtype.elementType))
            if isinstance(dtype, ArrayType)
            else dtype
        )

    return df.select(
        *[
            F.col(f.name).cast(rename_nested(f.dataType)).alias(rename(f.name))
            for f in df.schema
        ]
    )


def to_camel_case(name: str) -> str:
    return re.sub(r"(?<=[^_])_+([^_])", lambda match: match[1].upper(), name)


def to_snake_case(name: str) -> str:
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def cast_rows(
    df: DataFrame, schema: StructType | str, allow_narrowing: bool = False
) -> RoutedRows:
    """Cast ``df`` to ``schema``, matching fields by name recursively and dropping those not in ``schema``.

    Narrowing casts raise ``SchemaError`` unless ``allow_narrowing`` is set. In that case, rows with a value that
    can't be cast are routed to ``failed`` unchanged; values never silently overflow or become null.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    narrowed_fields = list(_find_narrowed_fields(df.schema, schema, ""))
    if narrowed_fields and not allow_narrowing:
        raise SchemaError(
            f"narrowing is not allowed, but needed for: {', '.join(narrowed_fields)}"
        )
    casts = {
        f.name: _cast_with_loss_check(
            F.col(f.name), df.schema[f.name].dataType, f.dataType
        )
        for f in schema
    }
    failures = F.concat_ws(
        ", ", *[F.when(is_lossy, name) for name, (_, is_lossy) in casts.items()]
    )
    passed, failed = route_errors(
        df.withColumn(
            "error", F.when(failures != "", F.concat(F.lit("no fit: "), failures))
        )
    )
    return RoutedRows(
        passed.select(*[value.alias(name) for name, (value, _) in casts.items()]),
        failed,
    )


def _flatten_schema(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    types_by_path = {}
    for field in schema:
        types_by_path[prefix + field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            types_by_path |= _flatten_schema(field.dataType, f"{prefix}{field.name}.")
    return types_by_path


def _find_narrowed_fields(
    source: DataType, target: DataType, path: str
) -> Iterator[str]:
    if (
        isinstance(source, _NESTED_TYPES) or isinstance(target, _NESTED_TYPES)
    ) and type(source) is not type(target):
        raise SchemaError(
            f"{path} can't go from {source.simpleString()} to {target.simpleString()}"
        )
    if isinstance(target, StructType):
        for field in target:
            field_path = f"{path}.{field.name}".lstrip(".")
            if field.name not in source.names:
                raise SchemaError(f"unknown field: {field_path}")
            yield from _find_narrowed_fields(
                source[field.name].dataType, field.dataType, field_path
            )
    elif isinstance(target, ArrayType):
        yield from _find_narrowed_fields(source.elementType, target.elementType, path)
    elif isinstance(target, MapType):
        yield from _find_narrowed_fields(
            _map_entries_type(source), _map_entries_type(target), path
        )
    elif not _is_widening_cast(source, target):
        yield path


def _is_widening_cast(source: DataType, target: DataType) -> bool:
    if source == target or (
        isinstance(target, StringType) and not isinstance(source, BinaryType)
    ):
        return True
    if source in _NUMERIC_TYPES and target in _NUMERIC_TYPES:
        return _NUMERIC_TYPES.index(source) < _NUMERIC_TYPES.index(target)
    promoted = (
        DecimalType(_INTEGER_PRECISION[source], 0)
        if source in _INTEGER_PRECISION
        else source
    )
    if isinstance(promoted, DecimalType) and isinstance(target, DecimalType):
        return (
            target.scale >= promoted.scale
            and target.precision - target.scale >= promoted.precision - promoted.scale
        )
    return isinstance(source, DateType) and isinstance(target, TimestampNTZType)


def _cast_with_loss_check(
    value: Column, source: DataType, target: DataType
) -> tuple[Column, Column]:
    """Return ``value`` cast to ``target``, and a condition that is true if any part overflowed or failed to cast."""
    if isinstance(target, StructType):
        casts = {
            f.name: _cast_with_loss_check(
                value[f.name], source[f.name].dataType, f.dataType
            )
            for f in target
        }
        struct = F.struct(
            *[field_value.alias(name) for name, (field_value, _) in casts.items()]
        )
        return F.when(value.isNotNull(), struct), F.array_contains(
            F.array(*[is_lossy for _, is_lossy in casts.values()]), True
        )
    if isinstance(target, ArrayType):
        return (
            F.transform(
                value,
                lambda element: _cast_with_loss_check(
                    element, source.elementType, target.elementType
                )[0],
            ),
            F.exists(
                value,
                lambda element: _cast_with_loss_check(
                    element, source.elementType, target.elementType
                )[1],
            ),
        )
    if isinstance(target, MapType):
        entries, is_lossy = _cast_with_loss_check(
            F.map_entries(value), _map_entries_type(source), _map_entries_type(target)
        )
        return F.map_from_entries(entries), is_lossy
    cast_value = value.try_cast(target)
    if isinstance(source, BinaryType) and isinstance(target, StringType):
        cast_value = F.try_validate_utf8(cast_value)
    if isinstance(source, DoubleType) and isinstance(target, FloatType):
        return cast_value, is_finite(value) & ~is_finite(cast_value)
    return cast_value, value.isNotNull() & cast_value.isNull()


def _map_entries_type(map_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", map_type.keyType).add("value", map_type.valueType)
    )
