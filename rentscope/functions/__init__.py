"""Column expressions shared by the operators. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from rentscope.functions.flags import available_flag, clean_double
from rentscope.functions.medians import exact_median
from rentscope.functions.privacy import PII_COLUMNS, pii_columns, pseudonym
from rentscope.functions.rounding import (
    exact_ratio,
    mean_half_away,
    round_half_away,
    round_half_even,
)

__all__ = [
    "PII_COLUMNS",
    "available_flag",
    "clean_double",
    "exact_median",
    "exact_ratio",
    "mean_half_away",
    "pii_columns",
    "pseudonym",
    "round_half_away",
    "round_half_even",
]
