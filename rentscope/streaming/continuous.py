"""The operational summary kept current while calendar and review rows stream in.

Calendar and review deliveries are read as one stream, so each micro-batch commits
the progress of both sources together. Each batch folds its rows into two state
tables and publishes a new summary:

- per-listing totals over all history (calendar rows, available rows, reviews); these
  only ever add up, so late rows count like any other;
- per listing-day counters for the trailing window only. The anchor (the latest date
  seen so far) never moves back, so days that fall out of the window can never
  re-enter it and are dropped from the state.

State and summary are parts of one versioned table. A batch writes both anew and commits
them together with its number, so one that is run again after a failure counts nothing
twice, and readers always meet a finished summary. Older versions go as the stream moves
on. So the state grows with the number of listings (times 31 days), not with the
calendar's history or the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.operators.calendar import TRAILING_DAYS
from rentscope.operators.ops import largest_first_small, ops_summary
from rentscope.sources.versioned import Manifest, VersionedTable
from rentscope.streaming.common import run_until_caught_up, stream_batch

TOTALS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("rows_all", T.LongType()),
        T.StructField("available_all", T.LongType()),
        T.StructField("reviews", T.LongType()),
    ]
)
RECENT_DAYS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("available", T.LongType()),
        T.StructField("cents", T.LongType()),
        T.StructField("priced", T.LongType()),
    ]
)
SUMMARY = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("num_listings", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("median_price", T.DoubleType()),
        T.StructField("avg_minimum_nights", T.DoubleType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("reviews_per_listing", T.DoubleType()),
        T.StructField("availability_30_rate", T.DoubleType()),
        T.StructField("availability_365_rate", T.DoubleType()),
    ]
)


def deliveries(calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Calendar and review streams as one stream of tagged rows."""
    cal = calendar.select(
        F.lit("calendar").alias("kind"),
        "listing_id",
        "date",
        "available",
        (F.col("price") * F.lit(100)).cast("bigint").alias("cents"),
    )
    rev = reviews.select(
        F.lit("review").alias("kind"),
        "listing_id",
        "date",
        F.lit(None).cast("boolean").alias("available"),
        F.lit(None).cast("bigint").alias("cents"),
    )
    return cal.unionByName(rev)


def summary_updater(
    table: VersionedTable, lookups: Callable[[], tuple[DataFrame, DataFrame]], days: int = TRAILING_DAYS
) -> Callable[[DataFrame, int], None]:
    """The batch function: fold a batch into the state and publish a new summary.

    ``lookups`` returns the current listing and neighbourhood tables.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        name, before = stream_batch(batch, batch_id), table.current()
        done = before.batches.get(name[0], -1)
        if done >= batch_id:
            return
        # a stream that starts afresh reads all deliveries again, so it starts without a state
        state = before if done >= 0 else Manifest()
        batch = batch.persist()
        try:
            _fold(batch, state, before, name)
        finally:
            batch.unpersist()

    def _fold(batch: DataFrame, state: Manifest, before: Manifest, name: tuple[str, int]) -> None:
        is_calendar = F.col("kind") == "calendar"
        is_available = is_calendar & F.coalesce(F.col("available"), F.lit(False))
        batch_totals = batch.groupBy("listing_id").agg(
            F.count_if(is_calendar).alias("rows_all"),
            F.count_if(is_available).alias("available_all"),
            F.count_if(F.col("kind") == "review").alias("reviews"),
        )
        totals = (
            table.read(TOTALS, ["totals"], state)
            .unionByName(batch_totals)
            .groupBy("listing_id")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows_all", "available_all", "reviews")])
        )
        days_before = table.read(RECENT_DAYS, ["recent_days"], state)
        anchor = batch.where(is_calendar).select("date").union(days_before.select("date")).agg(F.max("date")).scalar()
        in_window = F.col("date") >= F.date_sub(anchor, days)
        batch_days = (
            batch.where(is_calendar & in_window)
            .groupBy("listing_id", "date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(is_available).alias("available"),
                F.sum("cents").alias("cents"),
                F.count("cents").alias("priced"),
            )
        )
        recent = (
            days_before.where(in_window)
            .unionByName(batch_days)
            .groupBy("listing_id", "date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "available", "cents", "priced")])
        )
        parts = table.write_part(totals, "totals") | table.write_part(recent, "recent_days")
        written = Manifest(parts=parts)
        kept_totals = table.read(TOTALS, ["totals"], written)
        window = table.read(RECENT_DAYS, ["recent_days"], written).groupBy("listing_id").agg(
            F.sum("rows").alias("rows_window"),
            F.sum("available").alias("available_window"),
            F.sum("cents").alias("price_cents_window"),
            F.sum("priced").alias("priced_window"),
        )
        counters = kept_totals.select("listing_id", "rows_all", "available_all").join(
            window, "listing_id", "left"
        )
        reviews = kept_totals.select("listing_id", F.col("reviews").alias("total_reviews"))
        listing, neighbourhood = lookups()
        summary = ops_summary(listing, neighbourhood, counters=counters, reviews_per_listing=reviews)
        table.commit(before, parts | table.write_part(summary, "summary"), name)

    return update


def ops_summary_continuous(
    spark: SparkSession,
    calendar: DataFrame,
    reviews: DataFrame,
    lookups: Callable[[], tuple[DataFrame, DataFrame]],
    target: str,
    checkpoint: str,
) -> DataFrame:
    """Run the summary stream until it has caught up; return the published summary."""
    table = VersionedTable(spark, target)
    run_until_caught_up(deliveries(calendar, reviews).writeStream.foreachBatch(summary_updater(table, lookups)), checkpoint)
    return largest_first_small(table.read(SUMMARY, ["summary"]))
