"""The file formats restated with Python's ``csv`` and ``json``, to check the parsers against."""

from __future__ import annotations

import csv
import json
import re
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    TimestampNTZType,
)

from tillroll.sources.layouts import Field, Layout


class RawJsonNumber(str):
    """A JSON number as it was written."""


def _require(condition) -> None:
    if not condition:
        raise ValueError("the value doesn't fit")


def _convert_text(text: str, dtype: DataType):
    def written_as(pattern: str) -> str:
        _require(re.fullmatch(pattern, text, re.ASCII))
        return text

    match dtype:
        case LongType():
            _require(-(2**63) <= int(written_as(r"[+-]?\d+")) < 2**63)
            return int(text)
        case DecimalType():
            return Decimal(written_as(r"[+-]?\d{1,16}(\.\d\d?)?"))
        case DateType():
            return date.fromisoformat(written_as(r"\d{4}-\d\d-\d\d"))
        case TimestampNTZType():
            return datetime.fromisoformat(
                written_as(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?")
            )
        case DoubleType():
            return float(text)
    return str(text)


def csv_record(line: str, layout: Layout) -> tuple:
    """The typed values of a CSV line, followed by whether it is malformed."""
    texts = next(csv.reader([line], delimiter=layout.separator))
    values = []
    malformed = len(texts) != len(layout.fields)
    for field, text in zip(layout.fields, texts + [""] * len(layout.fields)):
        try:
            values.append(_convert_text(text, field.dtype) if text else None)
        except ValueError:
            values.append(None)
            malformed = True
    return (*values, malformed)


def _convert_json_value(value, dtype: DataType):
    if value is None:
        return None
    match dtype:
        case BooleanType():
            _require(isinstance(value, bool))
            return value
        case ArrayType():
            _require(isinstance(value, list))
            return [_convert_json_value(item, dtype.elementType) for item in value]
        case MapType():
            _require(isinstance(value, dict))
            return {
                key: _convert_json_value(item, dtype.valueType)
                for key, item in value.items()
            }
        case LongType() | DecimalType() | DoubleType():
            _require(isinstance(value, RawJsonNumber))
    _require(isinstance(value, str))
    return _convert_text(value, dtype)


def _convert_fields(
    document: dict, fields: tuple[Field, ...], faults: list[str]
) -> tuple:
    values = []
    for field in fields:
        value = document.get(field.source_name)
        try:
            if field.members and value is not None:
                _require(isinstance(value, dict))
                values.append(_convert_fields(value, field.members, faults))
            else:
                values.append(_convert_json_value(value, field.dtype))
        except ValueError:
            values.append(None)
            faults.append(field.name)
    return tuple(values)


def json_record(line: str, layout: Layout) -> tuple:
    """The typed values of a JSON line, followed by whether it is malformed."""
    try:
        document = json.loads(line, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
        _require(isinstance(document, dict))
    except ValueError:
        return (*(None for _ in layout.fields), True)
    faults: list[str] = []
    return (*_convert_fields(document, layout.fields, faults), bool(faults))
