"""The nightly run, demand forecasts and erasure of persons."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentscope.operators import forecasts
from rentscope.plans import erasure, nightly, snapshot, warehouse
from rentscope.sources.tables import read_table, read_tables
from tests.compare import assert_rows_equal
from tests.fixtures import frame


def copy_tables(spark, source, target, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_stopped_run_goes_on_behind_its_last_part(spark, data_dir, tmp_path, monkeypatch, folder):
    given = str(tmp_path)
    copy_tables(spark, f"{data_dir}/{folder}", given, ["listings", *warehouse.WAREHOUSE])
    whole = nightly.warehouse_nightly_run(spark, given)
    rows = whole.collect()
    assert all(r.neighbourhood is not None and r.published for r in rows)

    cleaned, clean = [], nightly._clean
    monkeypatch.setattr(nightly, "_clean", lambda *a: cleaned.append(clean(*a)) or cleaned[-1])
    with monkeypatch.context() as stopped:
        stopped.setattr(nightly, "_refresh", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.warehouse_nightly_run(spark, given)
    assert_rows_equal(nightly.warehouse_nightly_run(spark, given).collect(), rows, ordered=True)
    assert len(cleaned) == 1
    assert sum(r.num_listings for r in rows) == cleaned[0]["rows"]["listing"]["kept"]
    assert sum(r.total_reviews for r in rows) == cleaned[0]["rows"]["review"]["kept"]
    assert_rows_equal(whole.collect(), rows, ordered=True)


def test_changed_tables_start_a_new_run(spark, data_dir, tmp_path, monkeypatch):
    given = str(tmp_path)
    copy_tables(spark, f"{data_dir}/sf0.001", given, ["listings", *warehouse.WAREHOUSE])
    with monkeypatch.context() as stopped:
        stopped.setattr(nightly, "_refresh", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.warehouse_nightly_run(spark, given)
    first = spark.read.parquet(f"{given}/listing.parquet").where("neighbourhood_id = 1").limit(1)
    first.withColumn("listing_id", F.lit(10**12)).write.mode("append").parquet(f"{given}/listing.parquet")
    listings = nightly.warehouse_nightly_run(spark, given).agg(F.sum("num_listings")).first()[0]
    merged = warehouse.listing_snapshot_merge(spark, given)
    named = read_table(spark, given, "neighbourhood").where("name IS NOT NULL")
    assert listings == merged.drop("status").distinct().join(named, "neighbourhood_id", "left_semi").count()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_the_last_period(spark, data_dir, folder):
    t = read_tables(spark, f"{data_dir}/{folder}", ["listing", "review"])
    found = {r.listing_id: r for r in forecasts.listing_demand_forecast(t["listing"], t["review"]).collect()}
    dates = {r.review_id: (r.listing_id, r.date) for r in t["review"].select("review_id", "listing_id", "date").collect()}
    latest = max(date for _, date in dates.values())
    periods = Counter((i, (latest - date).days // 90) for i, date in dates.values())
    assert len(found) == t["listing"].count()
    assert all(r.recent_reviews == periods[i, 0] for i, r in found.items())
    error = sum(abs(r.expected_recent - r.recent_reviews) for r in found.values())
    assert error <= 0.9 * sum(abs(periods[i, 1] - periods[i, 0]) for i in found)


def test_recent_reviews_do_not_change_their_own_forecast(spark):
    def review(review_id, listing_id, days_ago):
        return (review_id, listing_id, dt.date(2024, 6, 30) - dt.timedelta(days_ago), 1, "r", "c")

    listing = frame(spark, [(i, 1, 7, None, 1, "r", "t") for i in (1, 2, 3)], "listing")
    old = [review(i, 1 + i % 2, 90 + 37 * i) for i in range(18)] + [review(99, 3, 900)]
    few = forecasts.listing_demand_forecast(listing, frame(spark, [*old, review(100, 1, 0), review(100, 1, 0)], "review"))
    many = [review(200 + i, 2, i) for i in range(90)]
    more = forecasts.listing_demand_forecast(listing, frame(spark, [*old, *many], "review"))
    few, more = ({r.listing_id: r for r in found.collect()} for found in (few, more))
    assert few[1].recent_reviews == 1 and more[2].recent_reviews == 90
    assert all(few[i].expected_recent == more[i].expected_recent for i in few)
    assert few[3].expected_recent == few[3].expected_next == 0 and more[2].expected_next > few[2].expected_next
    none = forecasts.listing_demand_forecast(listing, frame(spark, [], "review")).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0.0, 0.0)] * 3


def test_erasure_by_id_and_by_listing(spark, tmp_path):
    # persons made up for the test
    tables = {
        "host": [(7, "Ada", None, "http://h/7", 1), (8, "Bo", None, "http://h/8", 1)],
        "listing": [(1, 1, 7, None, 1, "r", "t"), (2, 1, 8, None, 1, "r", "t")],
        "listings": [(1, "N", 1.0, 1, 0, 0, None, "Ada"), (2, "N", 1.0, 1, 0, 0, None, "Bo"), (5, "N", 1.0, 1, 0, 0, 7, "Ada")],
        "review": [(1, 1, dt.date(2024, 1, 1), 70, "Cy", "x"), (1, 1, dt.date(2024, 1, 1), 70, "Cy", "x"), (2, 1, dt.date(2024, 1, 1), None, "Di", "x")],
    }
    for name, rows in tables.items():
        frame(spark, rows, name).write.parquet(f"{tmp_path}/{name}.parquet")
    hosts = spark.createDataFrame([(7,), (7,), (None,)], "host_id long")
    reviewers = spark.createDataFrame([(70,)], "reviewer_id long")
    first, _ = erasure.erase_persons(spark, str(tmp_path), hosts, reviewers)
    place, report = erasure.erase_persons(spark, str(tmp_path), hosts, reviewers)
    assert {(r.table_name, r.column_name): r.erased for r in report.collect()} == {
        ("host", "host_id"): 1, ("host", "host_name"): 1, ("host", "host_url"): 1, ("listing", "host_id"): 1,
        ("listings", "host_id"): 1, ("listings", "host_name"): 2, ("review", "reviewer_id"): 2, ("review", "reviewer_name"): 2,
    }
    left = read_tables(spark, place, tables)
    assert {r.host_name for r in left["listings"].collect()} == {None, "Bo"}
    assert sorted(r.reviewer_name or "" for r in left["review"].collect()) == ["", "", "Di"]
    assert first != place and erasure.earlier_versions(spark, str(tmp_path), place) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_stay_and_a_second_erasure_finds_nothing(spark, data_dir, tmp_path, folder):
    given = f"{data_dir}/{folder}"
    hosts = read_table(spark, given, "listing").groupBy("host_id").count().orderBy(F.desc("count")).limit(3)
    reviewers = read_table(spark, given, "review").select("reviewer_id").limit(50)
    place, report = erasure.erase_persons(spark, given, hosts, reviewers)
    assert report.count() == 8 and report.where("erased > 0").count() == 8
    copy_tables(spark, given, place, ["neighbourhood", "calendar_day", "segments"])
    for summary in (warehouse.ops_summary, snapshot.snapshot_summary):
        assert_rows_equal(summary(spark, place).collect(), summary(spark, given).collect())
    hosts, reviewers = (spark.createDataFrame(ids.collect(), ids.schema) for ids in (hosts, reviewers))
    assert erasure.erase_persons(spark, place, hosts, reviewers)[1].where("erased > 0").isEmpty()
