"""Nightly prices learned from other listings, to fill missing and spot implausible ones.

Listings are dealt into folds by id, and a listing's estimate uses the prices of the other folds
only, so its own price can't influence it. Where its calendar has prices, the estimate is their
geometric mean times the usual ratio of listing to calendar price. Otherwise it is the mean of
listings of the same neighbourhood and room type, drawn towards that of the room type and of all
listings where there are few.

Logarithms are summed as whole millionths, so results don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 10


def _log(price: str) -> str:
    return f"CASE WHEN {price} > 0 THEN CAST(round(ln(CAST({price} AS DOUBLE)) * 1000000) AS BIGINT) END"


def listing_price_estimates(
    listing: DataFrame, calendar: DataFrame, pull: float = 3.0, default_price: float = 100.0
) -> DataFrame:
    """Per listing row: its price and the price that other listings suggest.

    ``pull`` is how many listings the wider group's mean counts for. ``default_price`` is the
    estimate where no other listing and no calendar row has a price.
    """
    asked = calendar.groupBy("listing_id").agg(
        F.sum(F.expr(_log("price"))).alias("_total"), F.count(F.expr(_log("price"))).alias("_n")
    )
    rows = (
        listing.select("listing_id", "neighbourhood_id", "room_type", "listing_price")
        .join(asked.where("_n > 0").selectExpr("listing_id", "CAST(round(_total / _n) AS BIGINT) AS asked"), "listing_id", "left")
        .withColumn("fold", F.pmod(F.xxhash64("listing_id"), F.lit(FOLDS)))
        .withColumn("own", F.expr(_log("listing_price")))
    )
    cell = ["neighbourhood_id", "room_type", "fold"]
    # one row per neighbourhood, room type and fold: a small table
    cells = rows.groupBy(*cell).agg(
        F.sum("own").alias("price"), F.count("own").alias("prices"),
        F.sum(F.expr("own - asked")).alias("ratio"), F.count(F.expr("own - asked")).alias("ratios"),
    )

    def others(value: str, *group: str) -> F.Column:
        """The total of ``value`` in a group of cells, without the cell's own fold."""
        total, value = Window.partitionBy(*group), F.coalesce(value, F.lit(0))
        return F.sum(value).over(total) - F.sum(value).over(Window.partitionBy(*group, "fold"))

    every = F.lit(0).alias("every")
    learned = cells.withColumn("every", every).select(
        *[F.col(c).alias(f"_{c}") for c in cell],
        (others("ratio", "every") / F.nullif(others("ratios", "every"), F.lit(0))).alias("usual_ratio"),
        (others("price", "every") / F.nullif(others("prices", "every"), F.lit(0))).alias("of_all"),
        others("price", "room_type").alias("room_price"), others("prices", "room_type").alias("room_prices"),
        others("price", "neighbourhood_id", "room_type").alias("near_price"),
        others("prices", "neighbourhood_id", "room_type").alias("near_prices"),
    )
    of_room = f"(room_price + {pull} * of_all) / (room_prices + {pull})"
    of_near = f"(near_price + {pull} * {of_room}) / (near_prices + {pull})"
    same_cell = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cell]
    return rows.join(learned, same_cell, "left").selectExpr(
        "listing_id",
        "listing_price",
        f"coalesce(exp((asked + coalesce(usual_ratio, 0)) / 1000000), exp({of_near} / 1000000), {default_price}D) AS estimated_price",
    )
