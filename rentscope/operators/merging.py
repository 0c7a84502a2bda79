"""Bring the warehouse's listings up to date from a flat snapshot.

The snapshot is first reduced to one row per listing id, by an aggregate that is combined before
the shuffle; ids whose rows contradict each other are rejected as a whole. One full join by id
then decides what happens to each listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What two snapshot rows of one listing must agree in.
COMPARED = ("neighbourhood", "price", "minimum_nights", "host_id")


def snapshot_by_listing(listings: DataFrame) -> DataFrame:
    """Per listing id: the compared columns as ``snapshot``, and whether its rows agree.

    A price that is no number or doesn't fit the warehouse's column is NULL; NULL equals NULL.
    """
    price = F.expr("CASE WHEN try_cast(price AS decimal(12, 2)) IS NOT NULL THEN price END")
    row = F.struct(*[price.alias(c) if c == "price" else F.col(c) for c in COMPARED])
    return (
        listings.where("listing_id IS NOT NULL")
        .groupBy("listing_id")
        .agg(F.min(row).alias("snapshot"), F.max(row).alias("_high"))
        .select("listing_id", "snapshot", F.expr("snapshot <=> _high").alias("agrees"))
    )


def merge_listings(listing: DataFrame, neighbourhood: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``listing`` with the values and new listings of ``snapshot``, and each row's ``status``.

    ``snapshot`` comes from :func:`snapshot_by_listing`. Known listings take its minimum stay and,
    where it has one, its price. New ones take the smallest neighbourhood id of exactly that name.
    Merging the same snapshot again changes nothing.
    """
    ids = neighbourhood.where("name IS NOT NULL").groupBy("name").agg(F.min("neighbourhood_id").alias("named_id"))
    offered = snapshot.join(ids, F.col("snapshot.neighbourhood") == F.col("name"), "left").select(
        F.col("listing_id").alias("offered_id"), "snapshot", "agrees", "named_id"
    )
    joined = listing.join(offered, F.col("listing_id") == F.col("offered_id"), "full_outer")
    price = "try_cast(snapshot.price AS decimal(12, 2))"
    known, accepted = "listing_id IS NOT NULL", "coalesce(agrees, false)"
    new_price = f"CASE WHEN {accepted} THEN coalesce({price}, listing_price) ELSE listing_price END"
    new_nights = f"CASE WHEN {accepted} THEN snapshot.minimum_nights ELSE minimum_nights END"
    return joined.where(f"{known} OR {accepted}").selectExpr(
        "coalesce(listing_id, offered_id) AS listing_id",
        f"CASE WHEN {known} THEN neighbourhood_id ELSE named_id END AS neighbourhood_id",
        f"CASE WHEN {known} THEN host_id ELSE snapshot.host_id END AS host_id",
        f"{new_price} AS listing_price",
        f"{new_nights} AS minimum_nights",
        "room_type",
        "title",
        f"""CASE
            WHEN listing_id IS NULL THEN 'new'
            WHEN agrees IS NULL THEN 'absent'
            WHEN NOT agrees THEN 'contradictory'
            WHEN {new_price} <=> listing_price AND {new_nights} <=> minimum_nights THEN 'unchanged'
            ELSE 'changed'
        END AS status""",
    )


def rejected_rows(listings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The rows of ``listings`` that can't be merged: without an id, or of ids that contradict."""
    contradictory = snapshot.where("NOT agrees").select("listing_id")
    return listings.where("listing_id IS NULL").unionByName(listings.join(contradictory, "listing_id", "left_semi"))
