"""Declared schemas of the rental tables.

Every reader casts by column name to these types, so a job never depends on type
inference or on the physical column order of a file.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)

LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("availability_365", T.IntegerType()),
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
    ]
)

SEGMENTS = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("tourism_segment", T.StringType()),
        T.StructField("priority_level", T.StringType()),
    ]
)

NEIGHBOURHOOD = T.StructType(
    [
        T.StructField("neighbourhood_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

HOST = T.StructType(
    [
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("host_since", T.DateType()),
        T.StructField("host_url", T.StringType()),
        T.StructField("host_listings_count", T.IntegerType()),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("neighbourhood_id", T.IntegerType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("listing_price", PRICE),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

CALENDAR_DAY = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("price", PRICE),
    ]
)

REVIEW = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)

# One complete city, in a warehouse of its own with fewer columns.
CITY_NEIGHBOURHOOD = T.StructType([T.StructField("neighbourhood_id", T.LongType()), T.StructField("name", T.StringType())])
CITY_LISTING = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("neighbourhood_id", T.LongType()),
        T.StructField("listing_price", PRICE),
        T.StructField("minimum_nights", T.IntegerType()),
    ]
)
CITY_REVIEW = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "segments": SEGMENTS,
    "neighbourhood": NEIGHBOURHOOD,
    "host": HOST,
    "listing": LISTING,
    "calendar_day": CALENDAR_DAY,
    "review": REVIEW,
    "city_neighbourhood": CITY_NEIGHBOURHOOD,
    "city_listing": CITY_LISTING,
    "city_calendar_day": CALENDAR_DAY,
    "city_review": CITY_REVIEW,
}

SNAPSHOT_SUMMARY = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("num_listings", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("median_price", T.DoubleType()),
        T.StructField("avg_minimum_nights", T.DoubleType()),
        T.StructField("availability_365_avg", T.DoubleType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("reviews_per_listing", T.DoubleType()),
        T.StructField("tourism_segment", T.StringType()),
        T.StructField("priority_level", T.StringType()),
    ]
)

OPS_SUMMARY_STORED = T.StructType(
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
        T.StructField("avg_calendar_price_30", T.DoubleType()),
    ]
)

OPS_SUMMARY_COLUMNS = [f.name for f in OPS_SUMMARY_STORED.fields][:9]
OPS_SUMMARY_STORED_COLUMNS = [f.name for f in OPS_SUMMARY_STORED.fields]
SNAPSHOT_SUMMARY_COLUMNS = [f.name for f in SNAPSHOT_SUMMARY.fields]
