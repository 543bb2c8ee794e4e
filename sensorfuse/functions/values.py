"""Column helpers for literals, arithmetic, dates and arrays."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import is_valid_index


def nested_literal(values: Sequence, data_type: str) -> Column:
    """Build a nested literal in one JVM call, whereas ``lit`` takes several per element."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def round_down(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Exact for every 64-bit integer."""
    return value - F.pmod(value, F.lit(step))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Compute ``floor(dividend / divisor)`` without converting to floating point."""
    return F.call_function("div", round_down(dividend, divisor), F.lit(divisor))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_divide(F.unix_seconds(timestamp), 86_400).cast("int")
    )


def entry_at(array_col: Column, index: Column) -> Column:
    """Return the array element at a zero-based floating-point index, or null if the index is invalid."""
    return F.when(is_valid_index(index, array_col), F.get(array_col, index.cast("int")))


def array_sum(array_col: Column) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value_col)), F.lit(0))
