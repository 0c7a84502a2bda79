"""Small value conversions used by many operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def available_flag(col: Column) -> Column:
    """1 when a calendar day is marked available, 0 when it is not or unknown."""
    return F.when(col, F.lit(1)).otherwise(F.lit(0))


def clean_double(col: Column) -> Column:
    """NaN becomes NULL, so that means skip it and range rules do not fire on it."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
