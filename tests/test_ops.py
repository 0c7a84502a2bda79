from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentscope.operators import calendar, ops, quality
from rentscope.sources import read_tables
from tests.compare import assert_rows_equal
from tests.fixtures import CALENDAR_EDGE, LISTING_EDGE, NEIGHBOURHOOD_EDGE, OPS_EDGE, REVIEW_EDGE, frame


def _tables(spark, calendar_rows=CALENDAR_EDGE):
    return (
        frame(spark, LISTING_EDGE, "listing"),
        frame(spark, NEIGHBOURHOOD_EDGE, "neighbourhood"),
        frame(spark, calendar_rows, "calendar_day"),
        frame(spark, REVIEW_EDGE, "review"),
    )


def test_ops_summary_edge_cases(spark):
    out = ops.ops_summary(*_tables(spark), with_calendar_price=True)
    assert_rows_equal(out.collect(), OPS_EDGE, ordered=True)


def test_fused_window_counters_equal_separate_aggregates(spark):
    cal = frame(spark, CALENDAR_EDGE, "calendar_day")
    fused = calendar.listing_calendar_counters(cal).select(
        "listing_id",
        F.try_divide(F.col("available_window"), F.col("rows_window")).alias("r30"),
        (F.col("available_all") / F.col("rows_all")).alias("r365"),
    )
    fused = fused.where(F.col("r30").isNotNull())
    trailing = calendar.calendar_trailing(cal).select("listing_id", "availability_30_rate")
    whole = calendar.calendar_availability(cal)
    separate = trailing.join(whole, "listing_id")
    assert_rows_equal(fused.collect(), separate.collect())


def test_one_listing_available_39_of_365_days(spark):
    import datetime as dt

    start = dt.date(2023, 7, 1)
    rows = [(1, start + dt.timedelta(days=i), i < 39, Decimal("10.00")) for i in range(365)]
    listing, nb, cal, rev = _tables(spark, rows)
    out = ops.ops_summary(listing.where("listing_id = 1"), nb, cal, rev).first()
    assert out.availability_365_rate == 0.1068


def test_listing_metrics_zero_fill(spark):
    rows = {r.listing_id: r for r in ops.listing_metrics(*_tables(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[3].availability_30_rate == 0.0 and rows[3].avg_calendar_price_30 is None
    assert rows[3].total_reviews == 0
    assert rows[1].avg_calendar_price_30 == 100.0 and rows[1].availability_30_rate == 0.5


def test_ops_checks_cases(spark):
    summary = ops.ops_summary(*_tables(spark), with_calendar_price=True)
    assert quality.ops_checks(summary).first().passed
    empty = quality.ops_checks(summary.limit(0)).first()
    assert (empty.row_count, empty.null_neighbourhoods, empty.bad_prices, empty.bad_availability, empty.passed) == (
        0, 0, 0, 0, False,
    )
    bad = summary.withColumn("availability_30_rate", F.lit(1.0001))
    assert quality.ops_checks(bad).first().bad_availability == 2
    ok = summary.withColumn("availability_365_rate", F.lit(2.0)).withColumn("avg_price", F.lit(None).cast("double"))
    assert quality.ops_checks(ok).first().passed


def test_history_latest_month_equals_summary_window(spark):
    tables = _tables(spark)
    hist = ops.ops_summary_history(*tables).where(F.col("as_of") == "2024-03-31")
    summary = ops.ops_summary(*tables, with_calendar_price=True)
    got = hist.select("neighbourhood", "num_listings", "availability_30_rate", "avg_calendar_price_30")
    want = summary.select("neighbourhood", "num_listings", "availability_30_rate", "avg_calendar_price_30")
    assert_rows_equal(got.collect(), want.collect())
    months = ops.ops_summary_history(*tables).select("as_of").distinct().count()
    assert months == 12


def test_history_counts_reviews_up_to_each_month_end(spark):
    rows = {
        (r.as_of.isoformat(), r.neighbourhood): r.total_reviews
        for r in ops.ops_summary_history(*_tables(spark)).collect()
    }
    assert rows[("2024-01-31", "North")] == 1
    assert rows[("2024-02-29", "North")] == 2
    assert rows[("2024-03-31", "North")] == 4
    assert rows[("2023-12-31", "North")] == 0


def test_orphans(spark):
    listing, nb, cal, rev = _tables(spark)
    listing = listing.unionByName(frame(spark, [(6, None, 14, None, 2, "Shared room", None)], "listing"))
    cal = cal.unionByName(frame(spark, [(77, CALENDAR_EDGE[0][1], True, None)], "calendar_day"))
    got = {(r.table_name, r.reason): r.row_count for r in quality.orphan_rows_report(listing, nb, cal, rev).collect()}
    assert got == {
        ("listing", "null_neighbourhood_id"): 1,
        ("listing", "unknown_neighbourhood_id"): 1,
        ("calendar_day", "unknown_listing"): 1,
        ("review", "unknown_listing"): 0,
    }


def test_approx_median_is_an_occurring_value_within_rank_error(spark):
    rows = [(i, 1, 1, Decimal(i % 997) + Decimal("0.50"), 1, "Private room", None) for i in range(20000)]
    listing = frame(spark, rows, "listing")
    nb = frame(spark, [(1, "Big")], "neighbourhood")
    out = ops.approx_median_price(listing, nb).first()
    values = sorted(float(r[3]) for r in rows)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == out.approx_median_price]
    assert ranks and min(abs(r - (n + 1) / 2) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ops_summary_survives_repartitioning(spark, data_dir, folder):
    t = read_tables(spark, f"{data_dir}/{folder}", ["listing", "neighbourhood", "calendar_day", "review"])
    base = ops.ops_summary(t["listing"], t["neighbourhood"], t["calendar_day"], t["review"], with_calendar_price=True)
    shuffled = ops.ops_summary(
        t["listing"].repartition(7),
        t["neighbourhood"].repartition(3),
        t["calendar_day"].repartition(5, "date"),
        t["review"].repartition(9, "date"),
        with_calendar_price=True,
    )
    assert_rows_equal(shuffled.collect(), base.collect(), ordered=True)


def test_table_profile_reports_columns_as_stored(spark, tmp_path):
    from rentscope.plans import warehouse

    folder = str(tmp_path / "tables")
    spark.createDataFrame([(1, "A")], "neighbourhood_id int, name string").write.parquet(f"{folder}/neighbourhood.parquet")
    spark.createDataFrame([("t", 7, 1)], "title string, listing_id int, neighbourhood_id int").write.parquet(
        f"{folder}/listing.parquet"
    )
    spark.createDataFrame([], "listing_id bigint, date date").write.parquet(f"{folder}/calendar_day.parquet")
    spark.createDataFrame([(1, 7), (2, 7)], "review_id bigint, listing_id bigint").write.parquet(
        f"{folder}/review.parquet"
    )
    got = [tuple(r) for r in warehouse.table_profile(spark, folder).collect()]
    assert got == [
        ("calendar_day", "listing_id", 1, "bigint", 0),
        ("calendar_day", "date", 2, "date", 0),
        ("listing", "title", 1, "string", 1),
        ("listing", "listing_id", 2, "int", 1),
        ("listing", "neighbourhood_id", 3, "int", 1),
        ("neighbourhood", "neighbourhood_id", 1, "int", 1),
        ("neighbourhood", "name", 2, "string", 1),
        ("review", "review_id", 1, "bigint", 2),
        ("review", "listing_id", 2, "bigint", 2),
    ]


def test_host_listing_reconciliation_odd_rows(spark):
    from rentscope.functions import pseudonym

    # Hosts and listings made up for the test: a host without a host row, a NULL
    # reported count, a host without listings, a listing without a host, a hot host.
    host = spark.createDataFrame(
        [(1, 3), (2, None), (3, 2), (9, 0)], "host_id bigint, host_listings_count int"
    )
    listing = spark.createDataFrame(
        [(i, 1) for i in range(1, 51)] + [(60, 2), (61, 4), (62, 4), (63, None)], "listing_id bigint, host_id bigint"
    )
    out = quality.host_listing_reconciliation(host, listing, "salt").repartition(3)
    keys = {r.host_id: r.key for r in host.select("host_id", pseudonym(F.col("host_id"), "salt").alias("key")).collect()}
    got = {r.host_key: (r.reported_listings, r.warehouse_listings, r.difference) for r in out.collect()}
    four = spark.range(1).select(pseudonym(F.lit(4).cast("bigint"), "salt")).first()[0]
    assert got == {
        keys[1]: (3, 50, 47),
        keys[2]: (None, 1, None),
        keys[3]: (2, 0, -2),
        keys[9]: (0, 0, 0),
        four: (None, 2, None),
    }
