"""Dashboard datasets cut from the stored operational summary.

The summary holds one row per neighbourhood name, a set bounded by the fixed-size
neighbourhood lookup, so each cut is sorted inside one partition: one job, no
sampling pass of a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.ops import largest_first_small

# Columns of the dashboard feed: the stored summary without nights and calendar price.
DASHBOARD_COLUMNS = (
    "neighbourhood",
    "num_listings",
    "avg_price",
    "median_price",
    "total_reviews",
    "reviews_per_listing",
    "availability_30_rate",
    "availability_365_rate",
)

# Size of the top-neighbourhoods report.
TOP_N = 10


def _sorted(df: DataFrame, *keys) -> DataFrame:
    return df.repartition(1).sortWithinPartitions(*keys)


def dashboard_feed(summary: DataFrame) -> DataFrame:
    return largest_first_small(summary.select(*DASHBOARD_COLUMNS))


def top_neighbourhoods(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` neighbourhoods with most listings, ties by name, NULL name last."""
    return largest_first_small(summary).limit(n)


def card_listings(summary: DataFrame) -> DataFrame:
    return largest_first_small(summary.select("neighbourhood", "num_listings"))


def card_price(summary: DataFrame) -> DataFrame:
    return _sorted(
        summary.select("neighbourhood", "avg_price", "median_price"),
        F.desc_nulls_last("avg_price"),
        F.asc_nulls_last("neighbourhood"),
    )


def card_reviews(summary: DataFrame) -> DataFrame:
    return _sorted(
        summary.select("neighbourhood", "total_reviews", "reviews_per_listing"),
        F.desc("total_reviews"),
        F.asc_nulls_last("neighbourhood"),
    )


def card_availability(summary: DataFrame) -> DataFrame:
    return _sorted(
        summary.select("neighbourhood", "availability_30_rate", "availability_365_rate"),
        F.desc_nulls_last("availability_30_rate"),
        F.asc_nulls_last("neighbourhood"),
    )


def summary_lookup(summary: DataFrame, name: str) -> DataFrame:
    """Rows whose neighbourhood equals ``name`` exactly; the filter reaches the scan."""
    return summary.where(F.col("neighbourhood") == F.lit(name))
