"""Parse CSV lines with any number of fields, since ``from_csv`` requires a fixed schema."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, keeping quotes. ``separator`` must be one character."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'
    terminated_line = F.concat(line, F.lit(separator))
    return F.when(
        line.contains('"'), F.regexp_extract_all(terminated_line, F.lit(field_pattern))
    ).otherwise(F.split(line, escaped_sep))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
