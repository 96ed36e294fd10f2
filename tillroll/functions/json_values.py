"""Extract typed values from JSON lines using Spark's variant type.

A variant preserves each value's original JSON type. This distinguishes ``"12"`` from ``12`` and a
missing key from a type mismatch, both of which ``from_json`` hides. In this module, a *variant
schema* is a value's type as a string, such as ``DECIMAL(3,1)``; it is null for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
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
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.functions.conditions import any_of
from tillroll.functions.literals import parse_literal

# JSON path of the line's top-level object within the wrapper array.
ROOT = "$[0]"

_TEXT = StringType()
_TEXTS = ArrayType(StringType())

# Variant schema prefixes for each JSON type.
SHAPES = {
    "string": ["STRING"],
    "double": ["DECIMAL", "DOUBLE"],
    "bigint": ["BIGINT"],
    "boolean": ["BOOLEAN"],
    "struct": ["OBJECT"],
    "array": ["ARRAY"],
}

# JSON types that can be converted to each Spark type.
_ACCEPTED_KINDS = {
    StringType: ["string", "double", "bigint"],
    ByteType: ["bigint"],
    ShortType: ["bigint"],
    IntegerType: ["bigint"],
    LongType: ["bigint"],
    DecimalType: ["double", "bigint"],
    FloatType: ["double", "bigint"],
    DoubleType: ["double", "bigint"],
    BooleanType: ["boolean"],
    DateType: ["string"],
    TimestampType: ["string"],
    TimestampNTZType: ["string"],
    ArrayType: ["array"],
    MapType: ["struct"],
    StructType: ["struct"],
}


def parse_with_sentinel(line: Column) -> Column:
    """Parse a line that starts with a JSON object, wrapped in an array with a trailing sentinel.

    Spark stops parsing after the first value and would accept trailing text. Inside the array, such
    text either causes a syntax error or displaces the sentinel. The sentinel is the line's own hash
    so that the line cannot contain a copy of it.
    """
    wrapped = F.concat(
        F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]")
    )
    return F.when(
        line.startswith("{") | line.rlike(r"\A\s++\{"), F.try_parse_json(wrapped)
    )


def extract_complete_object(parsed: Column, line: Column) -> Column:
    """Return the ``parse_with_sentinel`` document if the line is exactly one object, else null."""
    return F.when(
        F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(line), parsed
    )


def parse_with_numbers_as_text(line: Column) -> Column:
    """Parse a valid JSON line, reading numbers as strings to preserve their original digits."""
    number_pattern = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+.eE0-9]*+)'
    quoted = F.regexp_replace(line, number_pattern, '$1"$2"')
    return F.try_parse_json(F.concat(F.lit("["), quoted, F.lit("]")))


def members(value: Column, path: str = "$") -> Column:
    """Return a JSON object's members as a map, or null if the value is not an object."""
    return F.try_variant_get(value, path, "map<string,variant>")


def schema_at_path(document: Column, path: str) -> Column:
    """Return the variant schema of the value at ``path``, matching keys exactly."""
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))


def is_kind(variant_schema: Column, *kinds: str) -> Column:
    """Check whether a variant schema matches any of the given JSON types from ``SHAPES``."""
    return any_of(
        variant_schema.startswith(prefix) for kind in kinds for prefix in SHAPES[kind]
    )


def conversion_failed(variant_schema: Column, converted: Column) -> Column:
    """Check whether a non-null JSON value became null during type conversion."""
    return converted.isNull() & (variant_schema != "VOID").eqNullSafe(True)


def may_lose_digits(variant_schema: Column, dtype: DataType) -> Column:
    """Check whether conversion to strings may drop digits, since a variant stores 1.50 as 1.5."""
    if dtype == _TEXT:
        return is_kind(variant_schema, "double")
    if dtype == _TEXTS:
        return is_kind(variant_schema, "array") & ~variant_schema.isin(
            "ARRAY<STRING>", "ARRAY<VOID>"
        )
    return F.lit(False)


def convert(
    document: Column,
    path: str,
    variant_schema: Column,
    dtype: DataType,
    verbatim: Column,
) -> Column:
    """Convert the value at ``path`` to ``dtype``; return null if it or any element is invalid.

    Strings are read from ``verbatim``, the same document with numbers quoted where necessary.
    """
    if type(dtype) not in _ACCEPTED_KINDS:
        raise TypeError(f"a JSON value can't be read as {dtype.simpleString()}")
    is_valid = is_kind(variant_schema, *_ACCEPTED_KINDS[type(dtype)])
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(document, path, "array<variant>")
        is_valid &= ~F.exists(
            items, lambda item: _element_conversion_failed(item, dtype.elementType)
        )
        if dtype != _TEXTS:
            return F.when(
                is_valid,
                F.transform(
                    items, lambda item: _convert_element(item, dtype.elementType)
                ),
            )
    elif isinstance(dtype, MapType):
        entries, value_type = members(document, path), dtype.valueType
        is_valid &= ~F.exists(
            F.map_values(entries),
            lambda item: _element_conversion_failed(item, value_type),
        )
        return F.when(
            is_valid,
            F.transform_values(
                entries, lambda _, item: _convert_element(item, value_type)
            ),
        )
    elif isinstance(dtype, StructType):
        entries = members(document, path)
        fields = (
            _convert_element(entries[field.name], field.dataType).alias(field.name)
            for field in dtype
        )
        return F.when(is_valid, F.struct(*fields))
    elif isinstance(dtype, DecimalType | DateType | TimestampType | TimestampNTZType):
        return F.when(
            is_valid, parse_literal(F.try_variant_get(document, path, "string"), dtype)
        )
    source = verbatim if dtype in (_TEXT, _TEXTS) else document
    return F.when(is_valid, F.try_variant_get(source, path, dtype.simpleString()))


def _convert_element(item: Column, dtype: DataType) -> Column:
    return convert(item, "$", F.schema_of_variant(item), dtype, item)


def _element_conversion_failed(item: Column, dtype: DataType) -> Column:
    return conversion_failed(F.schema_of_variant(item), _convert_element(item, dtype))
