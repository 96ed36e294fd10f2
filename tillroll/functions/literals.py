"""Strict parsing of strings into Spark types.

Spark's built-in readers are too lenient for monetary values: they parse the price ``26,04`` as
2604. Here a value is converted only if it exactly matches its type's format, and is null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_REAL_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# Required format for each type. The subsequent cast rejects overflow and invalid dates.
_PATTERNS_BY_TYPE = {
    ByteType: _INTEGER_PATTERN,
    ShortType: _INTEGER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    FloatType: _REAL_PATTERN,
    DoubleType: _REAL_PATTERN,
    BooleanType: r"(?:true|false)",
    DateType: _DATE_PATTERN,
    TimestampType: _TIMESTAMP_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
}


def parse_literal(text: Column, dtype: DataType) -> Column:
    """Parse ``text`` as ``dtype``, returning null for invalid values.

    Input is not trimmed, decimals are never rounded, and ``TimestampType`` values are read as UTC.
    """
    if isinstance(dtype, StringType):
        return text
    cast_input = (
        F.concat(text, F.lit("Z")) if isinstance(dtype, TimestampType) else text
    )
    return F.when(text.rlike(rf"\A{_get_pattern(dtype)}\z"), cast_input.try_cast(dtype))


def _get_pattern(dtype: DataType) -> str:
    if isinstance(dtype, DecimalType):
        integer_digits = dtype.precision - dtype.scale
        integer_part = f"[0-9]{{1,{integer_digits}}}+" if integer_digits else "0"
        return f"[+-]?{integer_part}" + (
            rf"(?:\.[0-9]{{1,{dtype.scale}}})?" if dtype.scale else ""
        )
    if type(dtype) not in _PATTERNS_BY_TYPE:
        raise TypeError(f"a text can't be read as {dtype.simpleString()}")
    return _PATTERNS_BY_TYPE[type(dtype)]


def is_castable(text: Column, dtype: DataType) -> Column:
    """Check whether ``text`` can be parsed as ``dtype``. Null is valid for every type."""
    return text.isNull() | parse_literal(text, dtype).isNotNull()


def code_as_number(text: Column | str) -> Column:
    """Parse a code as type inference would, dropping padding, a plus sign and leading zeros."""
    return parse_literal(F.trim(text), LongType())
