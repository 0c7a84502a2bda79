"""Streams fed in several batches, stopped and restarted, equal the batch jobs."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from rentscope import schemas
from rentscope.operators import calendar, ops, reviews
from rentscope.session import shared_root
from rentscope.sources import read_table
from rentscope.streaming import calendar as calendar_streams
from rentscope.streaming import continuous
from rentscope.streaming import reviews as review_streams
from rentscope.streaming.common import read_stream
from tests.compare import assert_rows_equal
from tests.fixtures import frame


PIECES = 4


def _land(df, folder, parts):
    """Write the pieces ``parts`` of ``df`` split four ways; copies of a review can land
    in different pieces, and later pieces can hold older rows."""
    for i, piece in enumerate(df.randomSplit([1.0] * PIECES, seed=3)):
        if i in parts:
            piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    return {name: read_table(spark, folder, name) for name in ("review", "calendar_day", "listing", "neighbourhood")}


def _run_twice(spark, table, schema, job):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    base = f"{shared_root(spark)}/stream-{uuid.uuid4().hex[:8]}"
    landing, target, checkpoint = f"{base}/in", f"{base}/out", f"{base}/ck"
    _land(table, landing, {0, 1})
    job(read_stream(spark, landing, schema, max_files_per_trigger=1), target, checkpoint)
    _land(table, landing, {2, 3})
    return job(read_stream(spark, landing, schema, max_files_per_trigger=1), target, checkpoint)


def test_review_counts_stream(spark, tables):
    got = _run_twice(
        spark, tables["review"], schemas.REVIEW, lambda s, t, c: review_streams.review_counts_stream(spark, s, t, c)
    )
    assert_rows_equal(got.collect(), reviews.review_counts(tables["review"]).collect())


def test_distinct_review_counts_stream(spark, tables):
    got = _run_twice(
        spark,
        tables["review"],
        schemas.REVIEW,
        lambda s, t, c: review_streams.distinct_review_counts_stream(spark, s, t, c),
    )
    want = tables["review"].groupBy("listing_id").agg(F.count_distinct("review_id").alias("reviews"))
    assert_rows_equal(got.collect(), want.collect())


def test_monthly_reviews_stream(spark, tables):
    got = _run_twice(
        spark, tables["review"], schemas.REVIEW, lambda s, t, c: review_streams.monthly_reviews_stream(spark, s, t, c)
    )
    want = tables["review"].groupBy("listing_id", F.trunc("date", "month").alias("month")).count()
    assert_rows_equal(got.collect(), want.collect())


def test_review_upsert_stream(spark, tables):
    got = _run_twice(
        spark, tables["review"], schemas.REVIEW, lambda s, t, c: review_streams.review_upsert_stream(spark, s, t, c)
    )
    assert_rows_equal(got.collect(), reviews.review_dedup(tables["review"]).collect())


def test_first_delivery_of_reviews_is_not_cached(spark, monkeypatch):
    base, cached = f"{shared_root(spark)}/stream-{uuid.uuid4().hex[:8]}", []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: cached.append(df) or persist(df, *level))

    def deliver(*rows):
        rows = [(i, 1, dt.date(2024, 1, 1), None, None, text) for i, text in rows]
        frame(spark, rows, "review").coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = read_stream(spark, f"{base}/in", schemas.REVIEW)
        stored = review_streams.review_upsert_stream(spark, stream, f"{base}/out", f"{base}/ck", bucket_ids=2)
        return sorted((r.review_id, r.comments) for r in stored.collect())

    assert deliver((1, "a"), (1, "a"), (2, None), (5, ""), (5, "")) == [(1, "a"), (2, None), (5, "")]
    assert not cached
    assert deliver((1, "later"), (3, "c"), (3, "c")) == [(1, "a"), (2, None), (3, "c"), (5, "")]


def test_calendar_rates_stream(spark, tables):
    got = _run_twice(
        spark,
        tables["calendar_day"],
        schemas.CALENDAR_DAY,
        lambda s, t, c: calendar_streams.calendar_rates_stream(spark, s, t, c),
    )
    assert_rows_equal(got.collect(), calendar.calendar_availability(tables["calendar_day"]).collect())


def test_ops_summary_continuous(spark, tables):
    base = f"{shared_root(spark)}/stream-{uuid.uuid4().hex[:8]}"
    cal_in, rev_in = f"{base}/calendar", f"{base}/review"

    def run():
        return continuous.ops_summary_continuous(
            spark,
            read_stream(spark, cal_in, schemas.CALENDAR_DAY, max_files_per_trigger=1),
            read_stream(spark, rev_in, schemas.REVIEW, max_files_per_trigger=1),
            lambda: (tables["listing"], tables["neighbourhood"]),
            f"{base}/summary",
            f"{base}/ck",
        )

    _land(tables["calendar_day"], cal_in, {0, 2})
    _land(tables["review"], rev_in, {1})
    run()
    _land(tables["calendar_day"], cal_in, {1, 3})
    _land(tables["review"], rev_in, {0, 2, 3})
    got = run()
    want = ops.ops_summary(tables["listing"], tables["neighbourhood"], tables["calendar_day"], tables["review"])
    assert_rows_equal(got.collect(), want.collect(), ordered=True)
