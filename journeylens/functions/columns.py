"""Small column expressions used by several jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double; 0 when either side is NULL or den is 0."""
    return F.coalesce(F.try_divide(as_double(num), as_double(den)), F.lit(0.0))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def mean_from(total: Column, count: Column) -> Column:
    """Mean from an exact (decimal or integer) total and a count; NULL if count is 0."""
    return F.try_divide(as_double(total), as_double(count))


def minmax_scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0 when hi = lo or a bound is NULL, NULL when x is NULL."""
    span = hi - lo
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(span > 0, (x - lo) / span).otherwise(F.lit(0.0))
    )


def zscored(x: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std; 0 when std is 0 or NULL, NULL when x is NULL."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(std > 0, (x - mean) / std).otherwise(F.lit(0.0))
    )


def spread(of: Callable[[Column], Column], x: Column) -> Column:
    """An aggregate such as a deviation or variance of ``x``, exactly 0 if all values are equal.

    Partial results of a constant that has no exact binary form merge to a value
    near 1e-17, which would pass for a real spread.
    """
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(of(x))


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal; built from text so no time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def all_not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond
