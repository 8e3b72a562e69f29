"""Column-level helpers shared by all operators: exact thresholds,
half-up percentages, canonical item sets, UTC dates and report text."""

from tillroll.functions.values import (
    as_fraction,
    canonical_set,
    min_count,
    percent_1dp,
    reaches_share,
    utc_date,
    utc_month,
)

__all__ = [
    "as_fraction",
    "canonical_set",
    "min_count",
    "percent_1dp",
    "reaches_share",
    "utc_date",
    "utc_month",
]
