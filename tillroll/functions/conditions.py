"""Predicates and conditional expressions over multiple columns."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return functools.reduce(operator.and_, map(F.isnotnull, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return functools.reduce(operator.or_, list(conditions) or [F.lit(False)])


def first_matching_label(cases: Iterable[tuple[object, Column]]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases))
