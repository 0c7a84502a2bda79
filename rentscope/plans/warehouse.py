"""Jobs over the rental warehouse: listings, neighbourhoods, calendar days, reviews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import calendar as cal
from rentscope.operators import cleanup, estimates, forecasts, merging, ops, profiling, quality, reviews, serving
from rentscope.plans.snapshot import pseudonym_salt
from rentscope.schemas import LISTING
from rentscope.session import schema_name, workspace
from rentscope.sources import read_table, read_tables
from rentscope.sources.stored import ensure_schema, point_view, write_stored_table
from rentscope.sources.tables import table_path
from rentscope.sources.versioned import VersionedTable

WAREHOUSE = ("listing", "neighbourhood", "calendar_day", "review")


def _warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, WAREHOUSE)


def calendar_anchor_date(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_anchor_date(read_table(spark, folder, "calendar_day"))


def calendar_trailing(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_trailing(read_table(spark, folder, "calendar_day"))


def calendar_availability(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_availability(read_table(spark, folder, "calendar_day"))


def calendar_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_duplicate_report(read_table(spark, folder, "calendar_day"))


def daily_availability(spark: SparkSession, folder: str) -> DataFrame:
    return cal.daily_availability(read_table(spark, folder, "calendar_day"))


def stale_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cal.stale_calendar_rows(read_table(spark, folder, "calendar_day"))


def listing_calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return cal.listing_calendar_coverage(read_table(spark, folder, "calendar_day"))


def bookable_stays(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["calendar_day", "listing"])
    return cal.bookable_stays(t["calendar_day"], t["listing"])


def cheapest_stays(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest week that can be booked, per neighbourhood and arrival date."""
    t = read_tables(spark, folder, ["calendar_day", "listing", "neighbourhood"])
    return cal.cheapest_stays(t["calendar_day"], t["listing"], t["neighbourhood"], nights=7)


def calendar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the scraped calendar into the workspace's one-row-per-listing-day table."""
    table = VersionedTable(spark, workspace(spark, folder, "calendar_merged"))
    return cal.merge_calendar_into(read_table(spark, folder, "calendar_day"), table)


def review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_counts(read_table(spark, folder, "review"))


def review_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_dedup(read_table(spark, folder, "review"))


def monthly_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["review", "listing", "neighbourhood"])
    return reviews.monthly_reviews(t["review"], t["listing"], t["neighbourhood"])


def neighbourhood_review_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["review", "listing", "neighbourhood"])
    return reviews.neighbourhood_review_terms(t["review"], t["listing"], t["neighbourhood"])


def listing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _warehouse(spark, folder)
    return ops.listing_metrics(t["listing"], t["neighbourhood"], t["calendar_day"], t["review"])


def ops_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _warehouse(spark, folder)
    return ops.ops_summary(t["listing"], t["neighbourhood"], t["calendar_day"], t["review"])


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The operational summary of the one complete city in the ``city_`` tables."""
    t = read_tables(spark, folder, [f"city_{name}" for name in WAREHOUSE])
    listing = t["city_listing"].withColumn("room_type", F.lit(None).cast("string"))
    return ops.ops_summary(listing, t["city_neighbourhood"], t["city_calendar_day"], t["city_review"])


def ops_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _warehouse(spark, folder)
    return ops.ops_summary_history(t["listing"], t["neighbourhood"], t["calendar_day"], t["review"])


def room_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "neighbourhood"])
    return ops.room_type_summary(t["listing"], t["neighbourhood"])


def approx_median_price(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "neighbourhood"])
    return ops.approx_median_price(t["listing"], t["neighbourhood"])


def card_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per neighbourhood; reads only the listing and neighbourhood tables."""
    t = read_tables(spark, folder, ["listing", "neighbourhood"])
    return serving.card_listings(ops.ops_summary(t["listing"], t["neighbourhood"]))


def card_price(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "neighbourhood"])
    return serving.card_price(ops.ops_summary(t["listing"], t["neighbourhood"]))


def card_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "neighbourhood", "review"])
    return serving.card_reviews(ops.ops_summary(t["listing"], t["neighbourhood"], review=t["review"]))


def card_availability(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "neighbourhood", "calendar_day"])
    return serving.card_availability(ops.ops_summary(t["listing"], t["neighbourhood"], calendar=t["calendar_day"]))


def orphan_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the summary's joins drop, after writing them to quarantine.

    Dropped rows go to one quarantine table per source, as a part for each reason; a later
    run replaces them. The counts are read from the written tables.
    """
    t = _warehouse(spark, folder)
    groups = quality.orphan_rows(t["listing"], t["neighbourhood"], t["calendar_day"], t["review"])
    written = {}
    for source in dict.fromkeys(table for table, _ in groups):
        quarantine = VersionedTable(spark, workspace(spark, folder, "quarantine", source))
        parts = {}
        for (table, reason), rows in groups.items():
            if table == source:
                parts |= quarantine.write_part(rows, reason)
        manifest = quarantine.commit(quarantine.current(), parts)
        for reason in parts:
            written[(source, reason)] = quarantine.read(t[source].schema, [reason], manifest)
    return quality.count_orphans(written)


def warehouse_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean warehouse tables and say what became of every row.

    Each run writes to a folder of its own; see :func:`clean_tables`.
    """
    t = _warehouse(spark, folder)
    counts = clean_tables(t, workspace(spark, folder, "cleanup", uuid.uuid4().hex))
    return cleanup.fate_counts(counts, t["listing"])


def clean_tables(t: dict[str, DataFrame], place: str) -> dict[str, dict[str, int]]:
    """Split the warehouse tables ``t`` by the fate of their rows, and count the rows of each.

    ``clean/<table>`` under ``place`` holds the kept rows, ``quarantine/<table>`` the unattached
    and conflicting ones with their ``fate``. The counts are those of the written tables; what a
    table has beyond them is copies.
    """
    spark = t["listing"].sparkSession
    counts = {}

    def split(table: str, owners: DataFrame, key: str) -> None:
        rows = t[table]
        attached = rows.join(owners, key, "left_semi").select(rows.columns)
        set_aside = rows.join(owners, key, "left_anti").select(rows.columns).withColumn("fate", F.lit("unattached"))
        kept = attached.distinct()
        if table == "calendar_day":
            kept = cleanup.single_calendar_days(attached)
            conflicts = cleanup.conflicting_calendar_days(attached)
            set_aside = set_aside.unionByName(conflicts.withColumn("fate", F.lit("conflict")))
        kept.write.parquet(f"{place}/clean/{table}")
        set_aside.write.parquet(f"{place}/quarantine/{table}")
        aside = spark.read.schema(set_aside.schema).parquet(f"{place}/quarantine/{table}").groupBy("fate").count()
        found = {row["fate"]: row["count"] for row in aside.collect()}
        found["kept"] = spark.read.schema(rows.schema).parquet(f"{place}/clean/{table}").count()
        counts[table] = found | {"copy": rows.count() - sum(found.values())}

    split("listing", cleanup.named_neighbourhoods(t["neighbourhood"]), "neighbourhood_id")
    listing_ids = spark.read.schema(LISTING).parquet(f"{place}/clean/listing").select("listing_id")
    split("calendar_day", listing_ids, "listing_id")
    split("review", listing_ids, "listing_id")
    return counts


def listing_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest snapshot into the listings, as a new version of the table.

    The view ``listing_current`` moves to the new version once it is complete. Snapshot
    rows that can't be merged go to a quarantine table of the same run.
    """
    return write_listing_version(spark, folder)[0]


def write_listing_version(spark: SparkSession, folder: str) -> tuple[DataFrame, str, DataFrame]:
    """The merged listings as a new version: its rows, its path, and the rejected snapshot rows."""
    t = read_tables(spark, folder, ["listings", "listing", "neighbourhood"])
    version, schema = uuid.uuid4().hex, schema_name(folder)
    ensure_schema(spark, schema, workspace(spark, folder, "catalog"))
    snapshot = merging.snapshot_by_listing(t["listings"])
    quarantine = workspace(spark, folder, "rejected_listings", version)
    rejected = merging.rejected_rows(t["listings"], snapshot)
    rejected.write.parquet(quarantine)
    merged = merging.merge_listings(t["listing"], t["neighbourhood"], snapshot)
    path = workspace(spark, folder, "catalog", "listing_versions", version)
    name = write_stored_table(merged, schema, f"listing_v{version}", path)
    point_view(spark, schema, "listing_current", name)
    return spark.read.schema(merged.schema).parquet(path), path, spark.read.schema(rejected.schema).parquet(quarantine)


def listing_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "review"])
    return forecasts.listing_demand_forecast(t["listing"], t["review"])


def listing_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "calendar_day"])
    return estimates.listing_price_estimates(t["listing"], t["calendar_day"])


def host_listing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported listings per host against the warehouse's own listings, by host key."""
    t = read_tables(spark, folder, ["host", "listing"])
    return quality.host_listing_reconciliation(t["host"], t["listing"], pseudonym_salt(spark))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_row_counts(read_tables(spark, folder, ["listing", "calendar_day", "review"]))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Columns as the files store them (names, order, types), so the tables are read
    with their file schema rather than the declared one."""
    names = ["neighbourhood", "listing", "calendar_day", "review"]
    return profiling.table_profile({name: spark.read.parquet(table_path(folder, name)) for name in names})
