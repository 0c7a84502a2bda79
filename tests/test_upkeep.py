"""Cleaning, merging and estimating warehouse tables, on rows made up for the tests."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators import calendar, cleanup, estimates, merging, reviews
from rentscope.plans import warehouse
from rentscope.sources.tables import read_tables
from tests.compare import assert_rows_equal
from tests.fixtures import frame


def day(month: int, number: int) -> dt.date:
    return dt.date(2024, month, number)


def home(listing_id, price, nights=2, neighbourhood_id=1, room="Private room"):
    return (listing_id, neighbourhood_id, 7, None if price is None else Decimal(price), nights, room, "t")


def test_stays_cross_months_and_break_at_taken_or_missing_dates(spark):
    free = [(1, day(1, 30)), (1, day(1, 31)), (1, day(2, 1)), (1, day(2, 3)), (1, day(2, 4)), (1, day(2, 5)), (9, day(1, 1))]
    rows = [(i, d, True, None) for i, d in free] + [(1, day(2, 4), None, None), (1, day(1, 31), True, None)]
    stays = calendar.bookable_stays(frame(spark, rows, "calendar_day"), frame(spark, [home(1, "10.00")], "listing"))
    assert [tuple(r) for r in stays.collect()] == [(1, day(1, 30), day(2, 1), 3, 2)]


def test_calendar_days_that_differ_are_set_aside_whole(spark):
    rows = [(1, day(1, 1), True, None), (1, day(1, 1), True, None), (1, day(1, 2), True, None), (1, day(1, 2), None, None)]
    days = frame(spark, rows, "calendar_day")
    assert [tuple(r) for r in cleanup.single_calendar_days(days).collect()] == [rows[0]]
    assert_rows_equal(cleanup.conflicting_calendar_days(days).collect(), rows[2:])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_clean_tables_keeps_every_row(spark, data_dir, tmp_path, folder):
    warehouse.warehouse_cleanup(spark, f"{data_dir}/{folder}")
    place = spark.conf.get("spark.checkpoint.dir")
    clean = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    names = ["listing", "calendar_day", "review"]
    latest = max(_runs(place), key=lambda run: run.stat().st_mtime)
    for name in names:
        clean.parquet(str(latest / "clean" / name)).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{data_dir}/{folder}/neighbourhood.parquet").write.parquet(f"{tmp_path}/neighbourhood.parquet")
    again = warehouse.warehouse_cleanup(spark, str(tmp_path)).where("fate != 'kept'")
    assert again.count() == 9 and again.agg(F.sum("rows")).first()[0] == 0
    assert warehouse.ops_summary(spark, str(tmp_path)).where("neighbourhood IS NULL").isEmpty()


def _runs(place):
    from pathlib import Path

    return list(Path(place.removeprefix("file:")).glob("rentscope/*/cleanup/*"))


def test_snapshot_merge_statuses(spark):
    listing = frame(spark, [home(1, "10.00"), home(2, "20.00"), home(3, None), home(4, "40.00"), home(5, "50.00")], "listing")
    names = frame(spark, [(8, "North"), (3, "North"), (4, None)], "neighbourhood")

    def seen(listing_id, price, nights=2, name="North"):
        return (listing_id, name, price, nights, 0, 0, 7, "h")

    snapshot_rows = [
        seen(1, 10.0), seen(1, 10.0), seen(2, float("nan"), 3), seen(3, 1e12), seen(4, 40.0), seen(4, 41.0),
        seen(6, 12.345), seen(7, None, name="north"), seen(8, 1.0), seen(8, 2.0), seen(None, 5.0),
    ]
    listings = frame(spark, snapshot_rows, "listings")
    snapshot = merging.snapshot_by_listing(listings)
    merged = merging.merge_listings(listing, names, snapshot)
    got = {r.listing_id: (r.neighbourhood_id, r.listing_price, r.minimum_nights, r.status) for r in merged.collect()}
    assert got == {
        1: (1, Decimal("10.00"), 2, "unchanged"), 2: (1, Decimal("20.00"), 3, "changed"), 3: (1, None, 2, "unchanged"),
        4: (1, Decimal("40.00"), 2, "contradictory"), 5: (1, Decimal("50.00"), 2, "absent"),
        6: (3, Decimal("12.35"), 2, "new"), 7: (None, None, 2, "new"),
    }
    assert merging.rejected_rows(listings, snapshot).count() == 5
    again = merging.merge_listings(merged.drop("status"), names, snapshot)
    assert again.where("status IN ('new', 'changed')").isEmpty()


def test_own_price_has_no_influence_on_the_estimate(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01", ["listing", "calendar_day"])
    found = estimates.listing_price_estimates(t["listing"], t["calendar_day"])
    known = found.where("listing_price > 0")
    middle = t["listing"].agg(F.median("listing_price")).first()[0]
    error = "abs({} - listing_price) / listing_price".format
    own, plain = known.select(F.median(F.expr(error("estimated_price"))), F.median(F.expr(error(middle)))).first()
    assert own <= plain / 2
    for listing_id in [r[0] for r in t["listing"].select("listing_id").orderBy("listing_id").limit(3).collect()]:
        price = F.when(F.col("listing_id") != listing_id, F.col("listing_price"))
        other = estimates.listing_price_estimates(t["listing"].withColumn("listing_price", price), t["calendar_day"])
        mine = F.col("listing_id") == listing_id
        assert other.where(mine).first().estimated_price == found.where(mine).first().estimated_price


def test_estimates_without_any_price(spark):
    listing = frame(spark, [home(1, "10.00", neighbourhood_id=None, room=None), home(2, None)], "listing")
    days = frame(spark, [(2, day(1, 1), True, Decimal("30.00"))], "calendar_day")
    found = {r.listing_id: r.estimated_price for r in estimates.listing_price_estimates(listing, days).collect()}
    assert found[1] == 100.0 and abs(found[2] - 30) < 1e-3
    assert estimates.listing_price_estimates(listing.limit(0), days).isEmpty()


def test_cheapest_stay_takes_the_highest_price_of_a_night(spark):
    free = lambda listing_id, days, price: [(listing_id, day(1, d), True, Decimal(price)) for d in days]
    rows = [*free(1, range(1, 9), "10.00"), *free(2, range(1, 8), "9.00"), *free(3, range(1, 8), "10.00"), *free(4, range(1, 8), "1.00")]
    rows += [(2, day(1, 3), True, Decimal("16.00")), (3, day(1, 4), True, None), (4, day(1, 5), None, None)]
    listing = frame(spark, [home(i, "5.00", neighbourhood_id=i % 2 + 1) for i in (1, 2, 3, 4)], "listing")
    names = frame(spark, [(1, None), (2, None)], "neighbourhood")
    found = calendar.cheapest_stays(frame(spark, rows, "calendar_day"), listing, names).orderBy("arrival").collect()
    assert [tuple(r) for r in found] == [(None, day(1, 1), 3, Decimal("70.00"), 1), (None, day(1, 2), 1, Decimal("70.00"), 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_terms_equal_plain_counts(spark, data_dir, folder):
    t = read_tables(spark, f"{data_dir}/{folder}", ["review", "listing", "neighbourhood"])
    names = {r[0]: r[1] for r in t["neighbourhood"].collect() if r[1] is not None}
    place = {r["listing_id"]: names.get(r["neighbourhood_id"]) for r in t["listing"].collect()}
    seen = {}
    for r in t["review"].collect():
        text = regex.sub("<[^>]*>", " ", r["comments"] or "").lower()
        if place.get(r["listing_id"]) and (words := set(regex.findall(r"[\p{L}\p{M}]+", text))):
            seen[r["review_id"]] = (place[r["listing_id"]], words)
    own, having = Counter(g for g, _ in seen.values()), Counter(w for _, words in seen.values() for w in words)
    both, n, scores = Counter((g, w) for g, words in seen.values() for w in words), len(seen), {}
    for (g, w), k in both.items():
        a, b = own[g], having[w]
        cells = [(k, a * b), (a - k, a * (n - b)), (b - k, (n - a) * b), (n - a - b + k, (n - a) * (n - b))]
        if k * n > b * a:
            scores.setdefault(g, []).append((-2 * sum(o * math.log(o * n / e) for o, e in cells if o), w, k))
    found = reviews.neighbourhood_review_terms(t["review"], t["listing"], t["neighbourhood"]).collect()
    assert len(found) == sum(min(10, len(terms)) for terms in scores.values())
    for row in found:
        score, _, _ = sorted(scores[row["neighbourhood"]])[row["position"] - 1]
        assert row["score"] == pytest.approx(-score)
        assert any(w == row["word"] and k == row["reviews"] and s == pytest.approx(score) for s, w, k in scores[row["neighbourhood"]])


def test_review_terms_of_copies_and_of_reviews_without_words(spark):
    texts = [(1, 1, "Quiet <br/>flat"), (1, 1, "Quiet <br/>flat"), (1, 1, "quiet"), (2, 1, None), (3, 1, "<b>12</b>"), (4, 2, "flat"), (None, 2, "Loud"), (5, 9, "loud")]
    rows = [(i, listing_id, day(1, 1), None, None, text) for i, listing_id, text in texts]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.REVIEW)  # ids may be null here
    listing = frame(spark, [home(1, "5.00"), home(2, "5.00", neighbourhood_id=2)], "listing")
    names = frame(spark, [(1, "North"), (2, "South")], "neighbourhood")
    found = reviews.neighbourhood_review_terms(spark.createDataFrame(rows, schema), listing, names).collect()
    assert sorted((r.neighbourhood, r.position, r.word, r.reviews) for r in found) == [("North", 1, "quiet", 2), ("South", 1, "loud", 1)]
