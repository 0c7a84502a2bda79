"""Rounding rules of the two summaries.

The snapshot summary rounds doubles to one decimal with ties to even (scale by ten,
round to the nearest integer, unscale). The operational summary rounds exact decimal
means half away from zero. Spark's ``avg`` of a decimal already rounds once at six
places, which can move a value across a tie before the second rounding, so the means
here are rounded from their exact numerator and denominator instead.

The helpers take SQL expressions (usually column names) and return one built-in
expression each, so a plan with many of them stays cheap to build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-listing rates and calendar prices are kept at this exact decimal precision.
RATIO_TYPE = "decimal(38,18)"


def round_half_even_sql(expr: str, places: int = 1) -> str:
    scale = f"{10**places}.0"
    return f"(rint(({expr}) * {scale}) / {scale})"


def round_half_even(expr: str, places: int = 1) -> Column:
    """Round a double to ``places`` decimals, ties to even, by scaling to an integer."""
    return F.expr(round_half_even_sql(expr, places))


def round_half_away_sql(expr: str, places: int) -> str:
    return f"CAST(round({expr}, {places}) AS DOUBLE)"


def round_half_away(expr: str, places: int) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.expr(round_half_away_sql(expr, places))


def exact_ratio_sql(numerator: str, denominator: str) -> str:
    num = f"CAST({numerator} AS DECIMAL(20,0))"
    den = f"CAST({denominator} AS DECIMAL(20,0))"
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} / {den} AS {RATIO_TYPE}) END)"


def exact_ratio(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a decimal(38,18); NULL when the denominator is 0.

    Both sides must be whole numbers (counts or sums in the smallest unit).
    """
    return F.expr(exact_ratio_sql(numerator, denominator))


def mean_half_away_sql(total: str, count: str, places: int, total_scale: int = 0) -> str:
    if total_scale > places:
        raise ValueError("total_scale must not exceed places")
    units = f"CAST(({total}) * {10**places} AS DECIMAL(38,0))"
    n = f"CAST({count} AS DECIMAL(38,0))"
    twice = f"(abs({units}) * 2 + {n})"
    step = f"({n} * 2)"
    whole = f"(({twice} - {twice} % {step}) / {step})"
    signed = f"(CASE WHEN {units} < 0 THEN -{whole} ELSE {whole} END)"
    value = f"CAST({signed} / {10**places} AS DECIMAL(38,{places}))"
    return f"(CASE WHEN {n} > 0 THEN CAST({value} AS DOUBLE) END)"


def mean_half_away(total: str, count: str, places: int, total_scale: int = 0) -> Column:
    """Exact ``total / count`` rounded half away from zero to ``places`` decimals.

    ``total`` is a whole number or a decimal whose scale (``total_scale``) is at most
    ``places``; the result is a double, NULL when ``count`` is 0 or NULL. The rounding
    is done in integer arithmetic, so it is exact for any count.
    """
    return F.expr(mean_half_away_sql(total, count, places, total_scale))
