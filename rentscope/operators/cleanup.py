"""Clean warehouse tables: one copy of each row, no contradictions, nothing unattached.

Every row of ``listing``, ``calendar_day`` and ``review`` has one fate, the first that applies:

- ``unattached``: a listing without a named neighbourhood, or a calendar or review row whose
  listing isn't kept;
- ``copy``: of rows that are equal in every column, all but one;
- ``conflict``: the calendar rows of a listing and date that still differ;
- ``kept``: the rest.

The functions below split rows by joins on ids and by aggregates that are combined before they
are shuffled, so a row delivered many times or a listing with many reviews stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FATES = ("unattached", "copy", "conflict", "kept")


def named_neighbourhoods(neighbourhood: DataFrame) -> DataFrame:
    return neighbourhood.where("name IS NOT NULL").select("neighbourhood_id")


def single_calendar_days(calendar: DataFrame) -> DataFrame:
    """One row per listing and date, without the dates whose rows differ."""
    rest = F.struct(*[c for c in calendar.columns if c not in ("listing_id", "date")])
    days = calendar.groupBy("listing_id", "date").agg(F.min(rest).alias("_low"), F.max(rest).alias("_high"))
    return days.where("_low <=> _high").select("listing_id", "date", "_low.*").select(calendar.columns)


def conflicting_calendar_days(calendar: DataFrame) -> DataFrame:
    """The distinct rows of each listing and date whose rows differ."""
    rest = F.struct(*[c for c in calendar.columns if c not in ("listing_id", "date")])
    days = calendar.groupBy("listing_id", "date").agg(F.min(rest).alias("_low"), F.max(rest).alias("_high"))
    differing = days.where("NOT (_low <=> _high)").select("listing_id", "date")
    return calendar.join(differing, ["listing_id", "date"], "left_semi").distinct().select(calendar.columns)


def fate_counts(counts: dict[str, dict[str, int]], like: DataFrame) -> DataFrame:
    """One row per table and fate, from the number of rows of each."""
    rows = [(table, fate, fates.get(fate, 0)) for table, fates in counts.items() for fate in FATES]
    return like.sparkSession.createDataFrame(rows, "table_name string, fate string, rows bigint")
