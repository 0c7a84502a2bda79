"""Storing, refreshing and serving the operational summary.

A refresh writes the new summary as a new table version beside the published one,
counts rule violations on what was written, and only then repoints the published
view; a failing version is never published and the previous one stays readable.
Every attempt appends one row to an audit table. Versions are never overwritten, so a
run stopped at any point is simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.operators import ops, quality, serving
from rentscope.schemas import OPS_SUMMARY_STORED
from rentscope.session import schema_name, workspace
from rentscope.sources import read_tables
from rentscope.sources.files import exists, state_of, subfolders
from rentscope.sources.stored import ensure_schema, point_view, register_stored_table, write_stored_table
from rentscope.sources.tables import table_path

# Tables that the summary is built from.
INPUTS = ("listing", "neighbourhood", "calendar_day", "review")
# Name of the stored summary table.
SUMMARY_TABLE = "ops_summary"
# Name of the view that readers of refreshed, checked versions use.
PUBLISHED_VIEW = "ops_summary_published"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_neighbourhoods", T.LongType()),
        T.StructField("bad_prices", T.LongType()),
        T.StructField("bad_availability", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("checked_at", T.TimestampType()),
        T.StructField("version", T.StringType()),
        T.StructField("table_name", T.StringType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields][:7]



def layout():
    """Stored row order: largest neighbourhoods first, then by name."""
    return (F.desc("num_listings"), F.asc_nulls_last("neighbourhood"))


@dataclass
class Store:
    """Where the stored summary of one set of input tables lives."""

    schema: str
    location: str

    @property
    def audit_path(self) -> str:
        return f"{self.location}/{SUMMARY_TABLE}_audit"


def store_for(spark: SparkSession, folder: str) -> Store:
    return Store(schema_name(folder), workspace(spark, folder, "catalog"))


def compute_summary(spark: SparkSession, folder: str, with_calendar_price: bool = True) -> DataFrame:
    t = read_tables(spark, folder, ["listing", "neighbourhood", "calendar_day", "review"])
    return ops.ops_summary(
        t["listing"], t["neighbourhood"], t["calendar_day"], t["review"], with_calendar_price=with_calendar_price
    )


def write_summary(spark: SparkSession, summary: DataFrame, store: Store, inputs: str = "unknown") -> str:
    """Store ``summary`` as a new version and return its table name.

    Earlier versions stay, so what was read from them stays readable. The rows are laid out
    largest first, with a copy sorted by name for lookups; the copy comes last and marks the
    version as complete. ``inputs`` says which state of the input tables it was built from.
    """
    ensure_schema(spark, store.schema, store.location)
    version = new_version()
    path = _stored_path(store, "by_size", inputs, version)
    name = write_stored_table(summary, store.schema, f"{SUMMARY_TABLE}_s{version}", path, layout())
    by_name = spark.table(name).repartition(1).sortWithinPartitions("neighbourhood")
    by_name.write.parquet(_stored_path(store, "by_name", inputs, version))
    point_view(spark, store.schema, f"{SUMMARY_TABLE}_current", name)
    return name


def _stored_path(store: Store, order: str, inputs: str, version: str = "") -> str:
    return f"{store.location}/{SUMMARY_TABLE}_{order}/{inputs}/{version}".rstrip("/")


def current_version(spark: SparkSession, folder: str) -> tuple[str, str, bool]:
    """The paths of the summary by size and by name, and whether it had to be rebuilt.

    A stored version answers only while the input files are those it was built from.
    """
    store = store_for(spark, folder)
    inputs = state_of(spark, [table_path(folder, name) for name in INPUTS])
    ready = lambda: [
        v for v in subfolders(spark, _stored_path(store, "by_name", inputs))
        if exists(spark, f"{_stored_path(store, 'by_name', inputs, v)}/_SUCCESS")
    ]
    rebuilt = not ready()
    if rebuilt:
        write_summary(spark, compute_summary(spark, folder), store, inputs)
    version = ready()[-1]
    return _stored_path(store, "by_size", inputs, version), _stored_path(store, "by_name", inputs, version), rebuilt


def current_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary of the tables as they are now, largest first."""
    return ops.largest_first_small(spark.read.schema(OPS_SUMMARY_STORED).parquet(current_version(spark, folder)[0]))


def read_stored(spark: SparkSession, name: str) -> DataFrame:
    """A stored summary, largest first; one row per name, so sorted in one partition."""
    return ops.largest_first_small(spark.table(name))


def ops_summary_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The summary with the window calendar price, stored under a name and read back."""
    name = write_summary(spark, compute_summary(spark, folder), store_for(spark, folder))
    return read_stored(spark, name)


def summary_publish_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of a freshly written summary version: refreshed, rows and columns."""
    name = write_summary(spark, compute_summary(spark, folder), store_for(spark, folder))
    written = spark.table(name)
    return written.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(True).alias("refreshed"), "row_count", F.lit(len(written.columns)).alias("col_count")
    )


def ops_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ops_checks(current_summary(spark, folder))


def summary_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    stored = ops_summary_stored(spark, folder)
    return quality.summary_consistency_check(compute_summary(spark, folder, with_calendar_price=False), stored)


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    return serving.dashboard_feed(current_summary(spark, folder))


def top_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    return serving.top_neighbourhoods(current_summary(spark, folder))


def summary_lookup(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The stored row of neighbourhood ``name``; by default the one with most listings."""
    by_size, by_name, _ = current_version(spark, folder)
    read = spark.read.schema(OPS_SUMMARY_STORED)
    if name is None:
        top = ops.largest_first_small(read.parquet(by_size)).select("neighbourhood").first()
        name = top["neighbourhood"] if top else None
    return serving.summary_lookup(read.parquet(by_name), name)


@dataclass
class RefreshResult:
    refreshed: bool
    passed: bool
    row_count: int
    col_count: int
    version: str
    table: str
    checks: dict


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}_{uuid.uuid4().hex[:8]}"


def version_path(store: Store, version: str) -> str:
    """Where a refresh keeps the files of one version."""
    return f"{store.location}/{SUMMARY_TABLE}_versions/{version}"


def published_summary(spark: SparkSession, store: Store) -> DataFrame | None:
    """The published summary, or None before the first successful refresh.

    A new session finds it again from the latest published audit row.
    """
    if spark.catalog.tableExists(f"{store.schema}.{PUBLISHED_VIEW}"):
        return read_stored(spark, f"`{store.schema}`.`{PUBLISHED_VIEW}`")
    try:
        audit = spark.read.schema(AUDIT_SCHEMA).parquet(store.audit_path)
        latest = audit.where(F.col("status") == "published").orderBy(F.desc("checked_at")).first()
    except AnalysisException:
        latest = None
    if latest is None:
        return None
    ensure_schema(spark, store.schema, store.location)
    target = register_stored_table(spark, store.schema, latest["table_name"], version_path(store, latest["version"]))
    point_view(spark, store.schema, PUBLISHED_VIEW, target)
    return read_stored(spark, f"`{store.schema}`.`{PUBLISHED_VIEW}`")


def refresh_summary(
    spark: SparkSession, summary: DataFrame, store: Store, raise_on_failure: bool = True
) -> RefreshResult:
    """Write a new version, check it, publish it only if it passes, audit the attempt.

    Raises ``QualityError`` after auditing when the version fails and
    ``raise_on_failure`` is set.
    """
    ensure_schema(spark, store.schema, store.location)
    version = new_version()
    table = f"{SUMMARY_TABLE}_v{version}"
    path = version_path(store, version)
    name = write_stored_table(summary, store.schema, table, path, layout())
    written = spark.table(name)
    checks = quality.ops_checks(written).first().asDict()
    passed = bool(checks["passed"])
    if passed:
        point_view(spark, store.schema, PUBLISHED_VIEW, name)
    row = (
        "published" if passed else "rejected",
        checks["row_count"],
        checks["null_neighbourhoods"],
        checks["bad_prices"],
        checks["bad_availability"],
        passed,
        dt.datetime.now(dt.timezone.utc),
        version,
        table,
    )
    spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(store.audit_path)
    result = RefreshResult(True, passed, checks["row_count"], len(written.columns), version, table, checks)
    if not passed and raise_on_failure:
        raise quality.QualityError(
            "ops_checks", f"summary version {version} failed its checks and was not published: {checks}"
        )
    return result


def read_audit(spark: SparkSession, store: Store) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(store.audit_path)


def ops_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run one refresh and return the version it built, and whether it was published.

    A rejected version leaves the published one as it was. Schedulers call
    :func:`refresh_summary`, which raises in that case.
    """
    store = store_for(spark, folder)
    result = refresh_summary(spark, compute_summary(spark, folder), store, raise_on_failure=False)
    return read_stored(spark, f"`{store.schema}`.`{result.table}`").withColumn("published", F.lit(result.passed))


def quality_gate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run one refresh and return its audit row."""
    store = store_for(spark, folder)
    result = refresh_summary(spark, compute_summary(spark, folder), store, raise_on_failure=False)
    return read_audit(spark, store).where(F.col("version") == result.version).select(*AUDIT_COLUMNS)
