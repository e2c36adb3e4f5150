"""Numeric expressions that stay NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, NULL when den is 0."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def bool_int(col: Column) -> Column:
    """Boolean flag as 0/1, NULL stays NULL."""
    return col.cast("int")


def signed_log(col: Column) -> Column:
    """sign(x) * ln(1 + |x|): compresses large magnitudes, keeps the sign."""
    return F.signum(col) * F.log1p(F.abs(col))


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero (Spark's `round` uses HALF_UP on the magnitude)."""
    return F.round(col, digits)


# Digits kept when a computed double is used as a sort key: values equal in
# exact arithmetic but summed in a different order then tie and fall through
# to the name tie-break.
SORT_DIGITS = 10


def sort_key(col: Column) -> Column:
    """A computed double rounded for ranking, so mathematical ties stay ties."""
    return F.round(col, SORT_DIGITS)
