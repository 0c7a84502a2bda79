"""The nightly run: update the listings, clean the warehouse, rebuild and publish the summary.

Each part writes to new places and then leaves a small record with its outcome, its row counts and
where its tables are. A run that was stopped goes on behind its last recorded part, as long as the
given tables are still the same; what a stopped part had written is not used. The summary that was
published before stays readable until the new one has passed its checks.

Records lie in the workspace under ``nightly/<state of the tables>/<run>/<part>.json``.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators import ops
from rentscope.plans import refresh
from rentscope.plans.warehouse import WAREHOUSE, clean_tables, write_listing_version
from rentscope.session import workspace
from rentscope.sources import read_tables
from rentscope.sources.files import create_text, exists, names_under, read_text, state_of
from rentscope.sources.tables import table_path

PARTS = ("merge", "cleanup", "refresh")


def warehouse_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Do one run, or the rest of a stopped one: the summary it built, and whether it was published."""
    place = _open_run(spark, folder)

    def part(name: str, work: Callable[[], dict]) -> dict:
        record = f"{place}/{name}.json"
        if not exists(spark, record):
            create_text(spark, record, json.dumps(work()))
        return json.loads(read_text(spark, record))

    merged = part("merge", lambda: _merge(spark, folder))
    cleaned = part("cleanup", lambda: _clean(spark, folder, merged["listing"]))
    built = part("refresh", lambda: _refresh(spark, folder, cleaned["tables"]))
    summary = spark.read.schema(schemas.OPS_SUMMARY_STORED).parquet(built["summary"])
    return ops.largest_first_small(summary).withColumn("published", F.lit(built["outcome"] == "published"))


def _open_run(spark: SparkSession, folder: str) -> str:
    """The folder of the run over the tables as they are now that isn't finished, or of a new one."""
    inputs = state_of(spark, [table_path(folder, name) for name in ("listings", *WAREHOUSE)])
    runs = workspace(spark, folder, "nightly", inputs)
    for run in sorted(names_under(spark, runs), reverse=True):
        if not exists(spark, f"{runs}/{run}/{PARTS[-1]}.json"):
            return f"{runs}/{run}"
    return f"{runs}/{refresh.new_version()}"


def _merge(spark: SparkSession, folder: str) -> dict:
    listings, path, rejected = write_listing_version(spark, folder)
    statuses = {row["status"]: row["count"] for row in listings.groupBy("status").count().collect()}
    return {"outcome": "written", "rows": statuses | {"rejected": rejected.count()}, "listing": path}


def _clean(spark: SparkSession, folder: str, listing: str) -> dict:
    tables = read_tables(spark, folder, [name for name in WAREHOUSE if name != "listing"])
    tables["listing"] = spark.read.schema(schemas.LISTING).parquet(listing)
    place = workspace(spark, folder, "cleanup", refresh.new_version())
    return {"outcome": "written", "rows": clean_tables(tables, place), "tables": f"{place}/clean"}


def _refresh(spark: SparkSession, folder: str, clean: str) -> dict:
    t = {name: spark.read.schema(schemas.TABLES[name]).parquet(f"{clean}/{name}") for name in WAREHOUSE if name != "neighbourhood"}
    names = read_tables(spark, folder, ["neighbourhood"])["neighbourhood"]
    summary = ops.ops_summary(t["listing"], names, t["calendar_day"], t["review"], with_calendar_price=True)
    store = refresh.store_for(spark, folder)
    built = refresh.refresh_summary(spark, summary, store, raise_on_failure=False)
    return {
        "outcome": "published" if built.passed else "rejected",
        "rows": {"summary": built.row_count},
        "summary": refresh.version_path(store, built.version),
    }
