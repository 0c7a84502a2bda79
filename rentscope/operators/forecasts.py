"""Forecasts of how many reviews, and so roughly how many stays, each listing will get.

A forecast for the next 90 days is the listing's mean number of reviews per 90 days over the last
eight such periods, scaled by the growth of all listings together. Two years even out both the
seasons and the few reviews that most listings get. Growth is the second year's total over the
first year's; the middle of the two years lies four and a half periods before the forecast one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 90
PERIODS = 8  # two years of history


def listing_demand_forecast(listing: DataFrame, review: DataFrame, most_growth: float = 2.0) -> DataFrame:
    """Per listing row: reviews in the latest 90 days, their forecast, and that of the next 90.

    ``expected_recent`` is learned only from reviews before those it forecasts. Copies of a review
    count once. Yearly growth counts as at most ``most_growth``-fold, and as no change where the first
    year has no review. Listings without reviews in the two years have a forecast of 0.
    """
    latest = review.agg(F.max("date")).first()[0]
    latest = F.lit(latest).cast("date")
    period = F.floor(F.datediff(latest, "date") / DAYS)
    in_reach = F.col("date") > F.date_sub(latest, DAYS * (PERIODS + 1))
    # copies are equal in these columns too; the id among them spreads a busy listing over all tasks
    seen = review.where(in_reach).select("review_id", "listing_id", period.alias("period")).distinct()
    counts = seen.groupBy("listing_id").agg(
        F.count_if(F.col("period") == 0).alias("recent"),
        F.count_if(F.col("period") == PERIODS).alias("oldest"),
        F.count("*").alias("every"),
        F.count_if(F.col("period") < PERIODS // 2).alias("second_year"),
        F.count_if(F.col("period").between(1, PERIODS // 2)).alias("second_year_before"),
    )
    of_all = counts.agg(*[F.sum(c) for c in ("recent", "oldest", "every", "second_year", "second_year_before")]).first()
    recent, oldest, every, second, second_before = (n or 0 for n in of_all)

    def scale(second_year: int, both: int) -> float:
        first_year = both - second_year
        growth = second_year / first_year if first_year else 1.0
        growth = min(max(growth, 1 / most_growth), most_growth)
        return growth ** ((PERIODS + 1) / PERIODS) / PERIODS

    n = lambda name: F.coalesce(F.col(name), F.lit(0))
    return listing.select("listing_id").join(counts, "listing_id", "left").select(
        "listing_id",
        n("recent").alias("recent_reviews"),
        ((n("every") - n("recent")) * scale(second_before, every - recent)).alias("expected_recent"),
        ((n("every") - n("oldest")) * scale(second, every - oldest)).alias("expected_next"),
    )
