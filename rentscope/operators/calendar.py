"""Per-listing and per-date measures of the daily calendar.

The trailing window is anchored on the latest date of the whole calendar (rows of
unknown listings included) and holds 31 dates: the anchor and the 30 days before it.
The anchor is found first, by a one-row aggregate over the date column, and enters
later plans as a literal: filters on it are then pushed into the parquet scan, where
they skip row groups and, on a date-partitioned calendar, whole partitions.

Calendar rows are the second-largest input, so every measure here is a single
map-side combined aggregate over the rows, with whole-number counters (prices in
cents) in the hot path; exact decimals are formed once per listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.rounding import exact_ratio_sql
from rentscope.schemas import CALENDAR_DAY
from rentscope.sources.versioned import VersionedTable

# Trailing window length in days before the anchor; the window holds this many + 1 dates.
TRAILING_DAYS = 30
# Rows older than this many days before the anchor are stale for the all-history rate.
STALE_DAYS = 365


def latest_date(calendar: DataFrame) -> dt.date | None:
    """The latest calendar date, found by a one-row aggregate (None when empty)."""
    return calendar.agg(F.max("date")).first()[0]


def date_literal_sql(value: dt.date | None) -> str:
    """A SQL date literal, or a typed NULL."""
    return f"DATE'{value.isoformat()}'" if value is not None else "CAST(NULL AS DATE)"


def anchor_date(calendar: DataFrame) -> Column:
    """The latest calendar date, as a date literal (NULL for an empty calendar)."""
    return F.lit(latest_date(calendar)).cast("date")


def calendar_anchor_date(calendar: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """One row: the latest date and the first date of the trailing window."""
    return calendar.agg(F.max("date").alias("latest_date")).select(
        "latest_date", F.date_sub("latest_date", days).alias("window_start")
    )


def _cents(col: Column) -> Column:
    return (col * F.lit(100)).cast("bigint")


def listing_calendar_counters(
    calendar: DataFrame, anchor: Column | None = None, days: int = TRAILING_DAYS
) -> DataFrame:
    """Whole-number counters per listing over all rows and over the trailing window.

    rows_all, available_all: all rows and those marked available; rows_window,
    available_window: the same inside the window; price_cents_window, priced_window:
    sum of non-NULL prices in cents and their number inside the window. Repeated rows
    count each time.
    """
    anchor = anchor if anchor is not None else anchor_date(calendar)
    tagged = calendar.select(
        "listing_id",
        "available",
        "price",
        (F.col("date") >= F.date_sub(anchor, days)).alias("_in_window"),
    )
    return tagged.groupBy("listing_id").agg(
        F.expr("count(1) AS rows_all"),
        F.expr("count_if(coalesce(available, false)) AS available_all"),
        F.expr("count_if(_in_window) AS rows_window"),
        F.expr("count_if(_in_window AND coalesce(available, false)) AS available_window"),
        F.expr("sum(CASE WHEN _in_window THEN CAST(price * 100 AS BIGINT) END) AS price_cents_window"),
        F.expr("count(CASE WHEN _in_window THEN price END) AS priced_window"),
    )


def window_price_sql(cents: str, priced: str) -> str:
    """Exact mean calendar price in the window as decimal(38,18); NULL without prices."""
    return exact_ratio_sql(cents, f"({priced}) * 100")


def calendar_trailing(calendar: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Per listing with window rows: mean asking price and availability rate there."""
    anchor = anchor_date(calendar)
    window = calendar.where(F.col("date") >= F.date_sub(anchor, days))
    is_available = F.coalesce(F.col("available"), F.lit(False))
    counted = window.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_available).alias("available"),
        F.sum(_cents(F.col("price"))).alias("cents"),
        F.count("price").alias("priced"),
    )
    return counted.select(
        "listing_id",
        F.try_divide(F.col("cents").cast("double"), F.col("priced") * F.lit(100.0)).alias(
            "avg_calendar_price_30"
        ),
        (F.col("available") / F.col("rows")).cast("double").alias("availability_30_rate"),
    )


def calendar_availability(calendar: DataFrame) -> DataFrame:
    """Per listing: share of all its calendar rows marked available (NULL counts 0)."""
    return calendar.groupBy("listing_id").agg(
        (F.count_if(F.coalesce(F.col("available"), F.lit(False))) / F.count(F.lit(1)))
        .cast("double")
        .alias("availability_365_rate")
    )


def calendar_duplicate_report(calendar: DataFrame) -> DataFrame:
    """Listing-days held by several rows, and whether their availability disagrees.

    NULL availability is a value of its own, so true and NULL disagree.
    """
    code = F.when(F.col("available").isNull(), F.lit(2)).when(F.col("available"), F.lit(1)).otherwise(F.lit(0))
    return (
        calendar.groupBy("listing_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.min(code).alias("_lo"), F.max(code).alias("_hi"))
        .where(F.col("rows") > 1)
        .select("listing_id", "date", "rows", (F.col("_lo") != F.col("_hi")).alias("conflicting"))
    )


def daily_availability(calendar: DataFrame) -> DataFrame:
    """Per date: listings with a row, rows, available rows and the available share."""
    return calendar.groupBy("date").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("available"), F.lit(False))).alias("available_rows"),
    ).withColumn("availability_rate", (F.col("available_rows") / F.col("rows")).cast("double"))


def stale_calendar_rows(calendar: DataFrame, days: int = STALE_DAYS) -> DataFrame:
    """Listings with rows dated before the anchor minus ``days``: how many, and the oldest."""
    anchor = anchor_date(calendar)
    return (
        calendar.where(F.col("date") < F.date_sub(anchor, days))
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("stale_rows"), F.min("date").alias("oldest_date"))
    )


def listing_calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Per listing: first and last date, distinct dates, span and days missing inside it."""
    return (
        calendar.groupBy("listing_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days"),
        )
        .withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("bigint"))
        .withColumn("missing_days", F.col("span_days") - F.col("days"))
    )


def bookable_stays(calendar: DataFrame, listing: DataFrame) -> DataFrame:
    """Unbroken runs of free nights that are long enough for the listing's minimum stay.

    A date is free if the listing has rows for it and all of them say so. Rows are first
    reduced to one per listing and free date, so a listing is bounded by its dates when
    its runs are found; consecutive dates keep the same distance to their rank.
    """
    free = F.every(F.coalesce("available", F.lit(False)))
    dates = calendar.groupBy("listing_id", "date").agg(free.alias("free")).where("free")
    rank = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    runs = (
        dates.withColumn("_run", F.date_sub("date", rank))
        .groupBy("listing_id", "_run")
        .agg(F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count("*").alias("nights"))
    )
    return (
        runs.join(listing.select("listing_id", "minimum_nights"), "listing_id")
        .where("nights >= minimum_nights")
        .select("listing_id", "first_night", "last_night", "nights", "minimum_nights")
    )


def cheapest_stays(calendar: DataFrame, listing: DataFrame, neighbourhood: DataFrame, nights: int = 7) -> DataFrame:
    """Per neighbourhood name and arrival date: how many listings offer ``nights``, and the cheapest.

    A night can be booked if all its rows are free and one has a price; the highest one counts.
    The rows are dealt by listing once, for both the nights and the stays; a listing is bounded
    by its dates. Of the stays only counts and minima move on to the neighbourhoods.
    """
    free = F.every(F.coalesce("available", F.lit(False)))
    dates = (
        calendar.repartition("listing_id")
        .groupBy("listing_id", "date")
        .agg(free.alias("free"), F.max("price").alias("price"))
        .where("free and price is not null")
    )
    stay = Window.partitionBy("listing_id").orderBy("date").rowsBetween(0, nights - 1)
    stays = dates.select(
        "listing_id", F.col("date").alias("arrival"), F.sum("price").over(stay).alias("total_price"),
        F.count("*").over(stay).alias("nights"), F.max("date").over(stay).alias("last_night"),
    ).where((F.col("nights") == nights) & (F.datediff("last_night", "arrival") == nights - 1))
    named = listing.where(F.col("minimum_nights") <= nights).join(neighbourhood, "neighbourhood_id")
    return (
        stays.join(named.select("listing_id", F.col("name").alias("neighbourhood")), "listing_id")
        .groupBy("neighbourhood", "arrival")
        .agg(F.count("*").alias("offers"), F.min(F.struct("total_price", "listing_id")).alias("best"))
        .select("neighbourhood", "arrival", "offers", F.col("best.total_price").cast("decimal(22,2)").alias("total_price"), "best.listing_id")
    )


def dedupe_listing_days(calendar: DataFrame) -> DataFrame:
    """One row per listing and day; a day scraped twice keeps its most available reading.

    Ties resolve deterministically: available true over false over NULL, then the
    higher price.
    """
    best = F.max(F.struct(F.col("available"), F.col("price"))).alias("_best")
    return calendar.groupBy("listing_id", "date").agg(best).select(
        "listing_id", "date", F.col("_best.available").alias("available"), F.col("_best.price").alias("price")
    )


def merge_calendar_into(updates: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert ``updates`` into ``table``, which holds one row per listing and day in monthly parts.

    Newly scraped days replace stored ones. Only months that receive rows are read, and written
    anew beside the old ones, so results read earlier keep their files. Rows are
    range-partitioned by month and listing before the write, so a month is spread over many
    tasks while each task writes files of few months, sorted by listing for tight parquet
    statistics.
    """
    fresh = dedupe_listing_days(updates).select(*CALENDAR_DAY.names)
    month = F.date_format("date", "yyyy-MM")
    before = table.current()
    if before.parts:
        # a few month names, told by the dates alone
        touched = [row[0] for row in updates.select(month).distinct().collect()]
        old = table.read(CALENDAR_DAY, touched, before)
        kept = old.join(fresh.select("listing_id", "date"), ["listing_id", "date"], "left_anti")
        fresh = kept.unionByName(fresh)
    rows = (
        fresh.withColumn("month", month)
        .repartitionByRange("month", "listing_id")
        .sortWithinPartitions("month", "listing_id", "date")
    )
    return table.read(CALENDAR_DAY, manifest=table.commit(before, table.write(rows, "month")))
