"""Jobs over the flat listing snapshot and its segment lookup."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators import privacy, snapshot
from rentscope.operators.quality import snapshot_checks as rule_counts
from rentscope.operators.quality import validate_snapshot_summary
from rentscope.session import workspace
from rentscope.sources import read_csv_checked, read_table, read_tables, write_csv

# Session setting that holds the pseudonym salt of a deployment.
SALT_SETTING = "spark.rentscope.pseudonymSalt"
# Environment variable that holds it where the session setting is absent.
SALT_VARIABLE = "RENTSCOPE_PSEUDONYM_SALT"


def pseudonym_salt(spark: SparkSession) -> str:
    """The deployment's salt. There is no default: with a public one, ids could be guessed."""
    salt = spark.conf.get(SALT_SETTING, None) or os.environ.get(SALT_VARIABLE)
    if not salt:
        raise ValueError(f"set {SALT_SETTING} or {SALT_VARIABLE} to a private pseudonym salt")
    return salt


def neighbourhood_stats(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.neighbourhood_stats(read_table(spark, folder, "listings"))


def snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listings", "segments"])
    return snapshot.snapshot_summary(t["listings"], t["segments"])


def snapshot_input_check(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.snapshot_input_check(spark, read_table(spark, folder, "listings"))


def snapshot_checks(spark: SparkSession, folder: str) -> DataFrame:
    return rule_counts(snapshot_summary(spark, folder))


def snapshot_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.snapshot_distinct_listings(read_table(spark, folder, "listings"))


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.host_portfolio(read_table(spark, folder, "listings"), pseudonym_salt(spark))


def segments_lookup_check(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listings", "segments"])
    return snapshot.segments_lookup_check(t["listings"], t["segments"])


def neighbourhood_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listings", "neighbourhood"])
    return snapshot.neighbourhood_name_variants(t["listings"], t["neighbourhood"])


def snapshot_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listings", "listing", "neighbourhood"])
    return snapshot.snapshot_warehouse_reconciliation(t["listings"], t["listing"], t["neighbourhood"])


def pseudonymized_listings(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.pseudonymize_listings(read_table(spark, folder, "listings"), pseudonym_salt(spark))


def pseudonymized_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.pseudonymize_hosts(read_table(spark, folder, "host"), pseudonym_salt(spark))


def pseudonymized_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.pseudonymize_reviews(read_table(spark, folder, "review"), pseudonym_salt(spark))


# Input tables screened for personal-data columns before publishing.
SCREENED_TABLES = ("listings", "host", "listing", "review", "calendar_day", "neighbourhood", "segments")


def pii_column_check(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.pii_column_check(spark, read_tables(spark, folder, SCREENED_TABLES, all_columns=True))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the listing snapshot as a headered CSV folder and read it back typed."""
    listings = read_table(spark, folder, "listings")
    path = workspace(spark, folder, "csv_round_trip", "listings")
    write_csv(listings, path)
    return read_csv_checked(spark, path, schemas.LISTINGS, multi_line=True)


def run_snapshot_job(
    spark: SparkSession,
    listings_path: str,
    segments_path: str,
    output_path: str,
    salt: str,
    record_path: str | None = None,
    multi_line: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read both CSV inputs, remove personal data, summarize, validate, write.

    A missing input raises ``FileNotFoundError``; a broken output rule raises
    ``QualityError`` for the first rule and nothing is written. The summary is
    written as a headered CSV folder, replacing earlier output. Returns the summary
    read back from that folder and the one-row run record, which is also appended to
    ``record_path`` when given.
    """
    started = time.time()
    listings = read_csv_checked(spark, listings_path, schemas.LISTINGS, multi_line=multi_line)
    segments = read_csv_checked(spark, segments_path, schemas.SEGMENTS, multi_line=multi_line)
    private = privacy.pseudonymize_listings(listings, salt)
    summary = snapshot.snapshot_summary(private, segments).persist()
    try:
        validate_snapshot_summary(summary)
        write_csv(summary.coalesce(1), output_path)
    finally:
        summary.unpersist()
    written = read_csv_checked(spark, output_path, schemas.SNAPSHOT_SUMMARY, multi_line=multi_line).orderBy(
        F.asc("neighbourhood"), F.asc("tourism_segment"), F.asc("priority_level")
    )
    duration = time.time() - started
    record = written.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sort_array(F.collect_list("neighbourhood")).alias("neighbourhoods"),
    ).select(
        "summary_rows",
        "neighbourhoods",
        F.lit(listings_path).alias("listings_path"),
        F.lit(segments_path).alias("segments_path"),
        F.lit(output_path).alias("output_path"),
        F.lit(float(duration)).alias("duration_seconds"),
    )
    if record_path:
        record.write.mode("append").parquet(record_path)
    return written, record
