import pytest
from pyspark.sql import functions as F

from rentscope.operators import privacy, quality, snapshot
from tests.compare import assert_rows_equal
from tests.fixtures import (
    LISTINGS_EDGE,
    LISTINGS_GOLDEN,
    SEGMENTS_EDGE,
    SEGMENTS_GOLDEN,
    SUMMARY_EDGE,
    SUMMARY_GOLDEN,
    frame,
)


def test_golden_summary_in_order(spark):
    listings = privacy.pseudonymize_listings(frame(spark, LISTINGS_GOLDEN, "listings"), "k7salt")
    out = snapshot.snapshot_summary(listings, frame(spark, SEGMENTS_GOLDEN, "segments"))
    assert_rows_equal(out.collect(), SUMMARY_GOLDEN, ordered=True)


def test_edge_cases(spark):
    out = snapshot.snapshot_summary(frame(spark, LISTINGS_EDGE, "listings"), frame(spark, SEGMENTS_EDGE, "segments"))
    assert_rows_equal(out.collect(), SUMMARY_EDGE, ordered=True)


def test_summary_survives_repartitioning(spark):
    listings = frame(spark, LISTINGS_EDGE * 3, "listings")
    a = snapshot.neighbourhood_stats(listings).collect()
    b = snapshot.neighbourhood_stats(listings.repartition(7)).collect()
    assert_rows_equal(a, b)


def test_missing_columns_are_named_together(spark):
    listings = frame(spark, LISTINGS_GOLDEN, "listings").drop("price", "minimum_nights")
    with pytest.raises(ValueError, match="price, minimum_nights"):
        snapshot.neighbourhood_stats(listings)
    check = snapshot.snapshot_input_check(spark, listings).collect()
    assert [(r.column_name, r.present) for r in check] == [
        ("listing_id", True),
        ("neighbourhood", True),
        ("price", False),
        ("minimum_nights", False),
        ("availability_365", True),
        ("number_of_reviews", True),
    ]


def _summary(spark, rows=SUMMARY_GOLDEN):
    return spark.createDataFrame(
        rows,
        "neighbourhood string, num_listings bigint, avg_price double, median_price double, "
        "avg_minimum_nights double, availability_365_avg double, total_reviews bigint, "
        "reviews_per_listing double, tourism_segment string, priority_level string",
    )


def _first_failure(df):
    rows = quality.snapshot_checks(df).collect()
    assert [r.position for r in rows] == list(range(1, 8))
    failing = [r.rule for r in rows if r.first_failure]
    return failing[0] if failing else None


def test_valid_summary_passes(spark):
    assert _first_failure(_summary(spark)) is None
    quality.validate_snapshot_summary(_summary(spark))


def test_empty_summary_missing_a_column_fails_as_empty(spark):
    assert _first_failure(_summary(spark).limit(0).drop("median_price")) == "not_empty"


def test_required_column_rule(spark):
    assert _first_failure(_summary(spark).drop("median_price")) == "required_columns"


def test_personal_data_passes_through_segments_and_fails(spark):
    segments = frame(spark, SEGMENTS_GOLDEN, "segments").withColumn("HOST_URL", F.lit("x"))
    out = snapshot.snapshot_summary(frame(spark, LISTINGS_GOLDEN, "listings"), segments)
    assert "HOST_URL" in out.columns
    with pytest.raises(quality.QualityError) as err:
        quality.validate_snapshot_summary(out)
    assert err.value.rule == "no_personal_data"


@pytest.mark.parametrize(
    "column,value,rule",
    [
        ("neighbourhood", None, "null_neighbourhood"),
        ("num_listings", 0, "positive_listings"),
        ("avg_price", -0.1, "non_negative_price"),
        ("availability_365_avg", -0.1, "availability_range"),
        ("availability_365_avg", 365.1, "availability_range"),
    ],
)
def test_row_rules(spark, column, value, rule):
    rows = [list(r) for r in SUMMARY_GOLDEN]
    idx = [f.name for f in _summary(spark).schema.fields].index(column)
    rows[1][idx] = value
    assert _first_failure(_summary(spark, [tuple(r) for r in rows])) == rule


@pytest.mark.parametrize("value", [0.0, 365.0, None])
def test_range_bounds_are_inclusive_and_null_passes(spark, value):
    rows = [list(r) for r in SUMMARY_GOLDEN]
    rows[0][5] = value
    rows[0][2] = 0.0 if value is not None else None
    assert _first_failure(_summary(spark, [tuple(r) for r in rows])) is None


def test_distinct_listings_keeps_near_copies(spark):
    rows = LISTINGS_EDGE + LISTINGS_EDGE[:3] + [(1, "Tie", 10.0, 1, 0, 1, 1, "h1 ")]
    out = snapshot.snapshot_distinct_listings(frame(spark, rows, "listings"))
    assert out.count() == len(LISTINGS_EDGE) + 1


def test_segments_lookup_problems(spark):
    out = snapshot.segments_lookup_check(frame(spark, LISTINGS_EDGE, "listings"), frame(spark, SEGMENTS_EDGE, "segments"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("Blank", "missing", 1),
        ("Nan", "missing", 1),
        ("Part", "duplicate", 2),
        ("Unused", "unmatched", 1),
    ]


def test_input_check_sees_columns_a_file_lacks(spark, tmp_path):
    from rentscope.plans import snapshot as snapshot_plans

    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        [(1, "A", 120, 3)], "listing_id bigint, neighbourhood string, availability_365 int, number_of_reviews bigint"
    ).write.parquet(f"{folder}/listings.parquet")
    spark.createDataFrame([("A", "mixed", "low")], "neighbourhood string, tourism_segment string, priority_level string").write.parquet(
        f"{folder}/segments.parquet"
    )
    check = snapshot_plans.snapshot_input_check(spark, folder).collect()
    assert [r.column_name for r in check if not r.present] == ["price", "minimum_nights"]
    with pytest.raises(ValueError, match="price, minimum_nights"):
        snapshot_plans.snapshot_summary(spark, folder)


def test_reading_missing_exports_raises_in_the_caller(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from rentscope.sources import read_tables

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_tables(spark, str(tmp_path / "absent"), ["listings", "segments"])
