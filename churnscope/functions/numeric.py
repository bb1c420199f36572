"""Exact ratios and rounding.

Reports round percentages either half away from zero (the SQL reports) or half to even (the
dataframe reports). Both are decided on exact decimals: the ratio of two integer counts is computed
as a decimal with 14 fractional digits, so a true half is never confused with a value a hair below
it, as binary doubles would. Division by zero yields null instead of failing under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hundred() -> Column:
    return F.lit(Decimal(100))


def exact_ratio(num: Column, den: Column) -> Column:
    """num / den as an exact decimal, null when den is 0 or null."""
    return F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))


def exact_percent(num: Column, den: Column) -> Column:
    """100 * num / den as an exact decimal, null when den is 0 or null."""
    return F.try_divide(num.cast("decimal(20,0)") * _hundred(), den.cast("decimal(20,0)"))


def exact_mean(col: Column) -> Column:
    """Mean of an integer column as an exact decimal (aggregate); null over no values."""
    return exact_ratio(F.sum(col), F.count(col))


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero, returned as double."""
    return F.round(x, digits).cast("double")


def round_half_even(x: Column, digits: int) -> Column:
    """Round half to even, returned as double."""
    return F.bround(x, digits).cast("double")


def safe_divide(num: Column, den: Column) -> Column:
    """num / den in doubles, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
