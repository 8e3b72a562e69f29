"""Exact arithmetic on counts, canonical sets and UTC calendar helpers.

Thresholds are percentages given as the decimal the user typed. They are
turned into exact fractions ``p/q`` and compared on integer counts:
``100*count >= s*N`` becomes ``100*q*count >= p*N`` in decimal(38,0), so a
count sitting exactly on the threshold is kept. Doubles would drop it
(``100*(29/100) >= 29`` is false in floating point).

Percentages are reported to one decimal with halves rounded up, computed in
integers as ``floor((2000*a + b) / (2*b)) / 10``; ``round`` on a double would
turn 28.75 (23 of 80) into 28.7.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)
_MICROS_PER_DAY = 86_400_000_000


def as_fraction(value) -> Fraction:
    """The exact value of a threshold, reading floats as the decimal typed."""
    if isinstance(value, Fraction):
        return value
    if isinstance(value, float):
        if not math.isfinite(value):
            raise ValueError(f"threshold must be finite, got {value}")
        return Fraction(str(value))
    if isinstance(value, (int, Decimal, str)):
        return Fraction(value)
    raise TypeError(f"threshold must be a number, got {type(value).__name__}")


def min_count(share, total: int) -> int:
    """Smallest count c with ``100*c >= share*total``."""
    f = as_fraction(share)
    return max(math.ceil(f * total / 100), 0)


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def reaches_share(count, total, share) -> Column:
    """``100*count >= share*total`` evaluated exactly on integer columns."""
    f = as_fraction(share)
    left = _col(count).cast(_WIDE) * F.lit(Decimal(100 * f.denominator))
    right = _col(total).cast(_WIDE) * F.lit(Decimal(f.numerator))
    return left >= right


def percent_1dp(count, total) -> Column:
    """``100*count/total`` rounded to one decimal, halves up; null when total is 0."""
    a = _col(count).cast("long")
    b = _col(total).cast("long")
    num = a * F.lit(2000) + b
    den = b * F.lit(2)
    tenths = (num - F.pmod(num, den)) / den
    return F.when(b > 0, tenths / F.lit(10.0)).cast("double")


def ratio_order(num: str, den: str) -> list[Column]:
    """Two columns that order rows by ``num/den`` exactly, for a ratio of up to 1.

    They are the ratio's first 18 decimals and the next 18, so different ratios of
    any two bigint counts stay apart.
    """
    scale = "1000000000000000000BD"
    first = f"(({num}) * {scale}) div ({den})"
    rest = f"(({num}) * {scale} - cast({first} as decimal(38,0)) * ({den}))"
    return [F.expr(first), F.expr(f"(cast({rest} as decimal(20,0)) * {scale}) div ({den})")]


def square_order(num: str, den: str) -> list[Column]:
    """Three columns that order rows by ``num * num / den`` exactly, for bigint columns with ``num <= den``.

    They are the whole part, the first 18 decimals and the next 18.
    """
    square = f"(cast({num} as decimal(19,0)) * {num})"
    whole = f"({square} div {den})"
    rest = f"cast({square} - cast({whole} as decimal(19,0)) * {den} as decimal(19,0))"
    return [F.expr(whole), *ratio_order(rest, f"cast({den} as decimal(19,0))")]


def canonical_set(items) -> Column:
    """Members without nulls or repeats, ascending; a null list stays null."""
    return F.array_sort(F.array_distinct(F.array_compact(_col(items))))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
