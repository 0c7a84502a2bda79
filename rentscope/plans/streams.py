"""Streaming jobs over a folder of tables: each table file is read as a stream.

Progress and results live in the folder's workspace, so running a job again resumes
from where it stopped and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope import schemas
from rentscope.session import workspace
from rentscope.sources import read_tables
from rentscope.sources.files import is_folder
from rentscope.sources.tables import table_path
from rentscope.streaming import calendar as calendar_streams
from rentscope.streaming import continuous
from rentscope.streaming import reviews as review_streams
from rentscope.streaming.common import read_stream


def _paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    base = workspace(spark, folder, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"


def _table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table's part files, or the one file it consists of.

    Spark streams folders only, so a single file is picked out of its folder by name.
    """
    path = table_path(folder, name)
    if is_folder(spark, path):
        return read_stream(spark, path, schemas.TABLES[name])
    return read_stream(spark, folder, schemas.TABLES[name], file_glob=f"{name}.parquet")


def review_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, folder, "review_counts")
    return review_streams.review_counts_stream(spark, _table_stream(spark, folder, "review"), target, checkpoint)


def distinct_review_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, folder, "distinct_review_counts")
    stream = _table_stream(spark, folder, "review")
    return review_streams.distinct_review_counts_stream(spark, stream, target, checkpoint)


def monthly_reviews_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, folder, "monthly_reviews")
    return review_streams.monthly_reviews_stream(spark, _table_stream(spark, folder, "review"), target, checkpoint)


def review_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, folder, "review_upsert")
    return review_streams.review_upsert_stream(spark, _table_stream(spark, folder, "review"), target, checkpoint)


def calendar_rates_stream(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, folder, "calendar_rates")
    stream = _table_stream(spark, folder, "calendar_day")
    return calendar_streams.calendar_rates_stream(spark, stream, target, checkpoint)


def ops_summary_continuous(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _paths(spark, folder, "ops_summary")

    def lookups():
        t = read_tables(spark, folder, ["listing", "neighbourhood"])
        return t["listing"], t["neighbourhood"]

    return continuous.ops_summary_continuous(
        spark,
        _table_stream(spark, folder, "calendar_day"),
        _table_stream(spark, folder, "review"),
        lookups,
        target,
        checkpoint,
    )
