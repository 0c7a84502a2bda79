"""Removing and pseudonymizing personal data before anything is shared."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import PII_COLUMNS, pii_columns, pseudonym


def pseudonymize_listings(listings: DataFrame, salt: str, key_length: int = 12) -> DataFrame:
    """Drop ``host_name``; replace ``host_id`` by a salted ``host_key`` at the end.

    Either column may be absent; the input is never changed in place.
    """
    out = listings.drop("host_name") if "host_name" in listings.columns else listings
    if "host_id" in out.columns:
        out = out.withColumn("host_key", pseudonym(F.col("host_id"), salt, key_length)).drop("host_id")
    return out


def pseudonymize_hosts(host: DataFrame, salt: str, key_length: int = 12) -> DataFrame:
    """Host table without name and profile address; the id becomes ``host_key``.

    The key equals the one in the pseudonymized listings for the same salt.
    """
    return host.select(
        pseudonym(F.col("host_id"), salt, key_length).alias("host_key"),
        "host_since",
        "host_listings_count",
    )


def pseudonymize_reviews(review: DataFrame, salt: str, key_length: int = 12) -> DataFrame:
    """Reviews without reviewer name; the reviewer id becomes ``reviewer_key``."""
    return review.select(
        "review_id",
        "listing_id",
        "date",
        pseudonym(F.col("reviewer_id"), salt, key_length).alias("reviewer_key"),
        "comments",
    )


def pii_column_check(
    spark: SparkSession, tables: Mapping[str, DataFrame], names: tuple[str, ...] = PII_COLUMNS
) -> DataFrame:
    """One row per table and column holding direct personal data (names ignore case).

    Only the schemas are inspected, so no table data is read.
    """
    rows = [(table, column) for table, df in tables.items() for column in pii_columns(df, names)]
    return spark.createDataFrame(rows, "table_name string, column_name string")
