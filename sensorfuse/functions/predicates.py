"""Row-level filter predicates."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorfuse.schema import UNLABELLED


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite; null input returns null. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def _all_columns_match(col_names: Iterable[str], sql_template: str) -> Column:
    """Check a SQL predicate on every column. This takes one JVM call, versus ten per ``Column`` operator."""
    return F.expr(" AND ".join(sql_template.format(f"`{name}`") for name in col_names))


def all_present(*col_names: str) -> Column:
    """Check that no column is null. NaN is allowed."""
    return _all_columns_match(col_names, "{0} IS NOT NULL")


def all_numbers(*col_names: str) -> Column:
    """Check that no column is null or NaN. Infinity is allowed."""
    return _all_columns_match(col_names, "{0} IS NOT NULL AND NOT isnan({0})")


def all_finite(*col_names: str) -> Column:
    """Check that no column is null, NaN or infinite."""
    return all_of(
        F.col(name).isNotNull() & is_finite(F.col(name)) for name in col_names
    )


def is_labelled(label_col: str = "gt", sentinel: str = UNLABELLED) -> Column:
    """Check that the label is neither null nor an exact match for ``sentinel``."""
    return F.col(label_col).isNotNull() & (F.col(label_col) != sentinel)


def is_valid_index(index: Column, array_col: Column) -> Column:
    """Check that the zero-based ``index`` is a whole number within the bounds of ``array_col``."""
    return (index >= 0) & (index < F.array_size(array_col)) & (index == F.rint(index))
