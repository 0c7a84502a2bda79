import os
import uuid

import pytest
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators.quality import QualityError
from rentscope.plans.snapshot import run_snapshot_job
from rentscope.session import shared_root
from rentscope.sources import read_csv_checked, write_csv
from tests.compare import assert_rows_equal
from tests.fixtures import LISTINGS_GOLDEN, SEGMENTS_GOLDEN, SUMMARY_GOLDEN, frame


def _fresh(spark, name):
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


# Made-up host names with the awkward text a scraper export can hold.
AWKWARD = [
    (1, " Padded ", 10.0, 1, 0, 1, 1, "Ann, \"the\" host"),
    (2, "Line\nbreak", float("nan"), 1, 0, None, 2, "Zoë 😀"),
    (3, "NA", None, 1, 0, 0, None, ""),
    (4, None, 5.5, 2, 365, 3, 4, "null"),
    (5, "Back\\slash", 1e7, 3, 1, 2, 5, "NaN"),
    (5, "Back\\slash", 1e7, 3, 1, 2, 5, "NaN"),
]


def test_csv_round_trip_laws(spark):
    path = _fresh(spark, "csv")
    write_csv(frame(spark, AWKWARD, "listings"), path)
    got = read_csv_checked(spark, path, schemas.LISTINGS, multi_line=True)
    assert got.schema == schemas.LISTINGS
    want = [
        (1, " Padded ", 10.0, 1, 0, 1, 1, "Ann, \"the\" host"),
        (2, "Line\nbreak", None, 1, 0, None, 2, "Zoë 😀"),
        (3, None, None, 1, 0, 0, None, ""),
        (4, None, 5.5, 2, 365, 3, 4, None),
        (5, "Back\\slash", 1e7, 3, 1, 2, 5, None),
        (5, "Back\\slash", 1e7, 3, 1, 2, 5, None),
    ]
    assert_rows_equal(got.collect(), want)


def test_csv_binds_columns_by_header_name(spark):
    path = _fresh(spark, "csv")
    shuffled = frame(spark, LISTINGS_GOLDEN, "listings").select("price", "listing_id", "neighbourhood")
    write_csv(shuffled, path)
    got = read_csv_checked(spark, path, schemas.LISTINGS)
    assert got.columns == ["listing_id", "neighbourhood", "price"]
    assert got.where("listing_id = 2").first().price == 210.0


def test_missing_csv_path_raises(spark):
    with pytest.raises(FileNotFoundError):
        read_csv_checked(spark, _fresh(spark, "absent"), schemas.LISTINGS)


def _inputs(spark, listings_rows=LISTINGS_GOLDEN, segments_rows=SEGMENTS_GOLDEN):
    base = _fresh(spark, "job")
    write_csv(frame(spark, listings_rows, "listings"), f"{base}/listings")
    write_csv(frame(spark, segments_rows, "segments"), f"{base}/segments")
    return base


def test_snapshot_job_writes_summary_and_record(spark):
    base = _inputs(spark)
    summary, record = run_snapshot_job(
        spark, f"{base}/listings", f"{base}/segments", f"{base}/out", "k7salt", record_path=f"{base}/runs"
    )
    assert_rows_equal(summary.collect(), SUMMARY_GOLDEN, ordered=True)
    rec = record.first()
    assert rec.summary_rows == 5
    assert rec.neighbourhoods == sorted(r[0] for r in SUMMARY_GOLDEN)
    assert rec.duration_seconds >= 0
    assert spark.read.parquet(f"{base}/runs").count() == 1
    again, _ = run_snapshot_job(spark, f"{base}/listings", f"{base}/segments", f"{base}/out", "k7salt")
    assert again.count() == 5


def test_snapshot_job_stops_on_first_failing_rule_and_writes_nothing(spark):
    rows = [r[:4] + (400,) + r[5:] for r in LISTINGS_GOLDEN]
    base = _inputs(spark, rows)
    with pytest.raises(QualityError) as err:
        run_snapshot_job(spark, f"{base}/listings", f"{base}/segments", f"{base}/out", "k7salt")
    assert err.value.rule == "availability_range"
    assert not os.path.exists(f"{base}/out".replace("file:", ""))


def test_snapshot_job_missing_input(spark):
    base = _inputs(spark)
    with pytest.raises(FileNotFoundError):
        run_snapshot_job(spark, f"{base}/nothing", f"{base}/segments", f"{base}/out", "k7salt")


def test_snapshot_job_refuses_missing_columns(spark):
    base = _fresh(spark, "job")
    write_csv(frame(spark, LISTINGS_GOLDEN, "listings").drop("price"), f"{base}/listings")
    write_csv(frame(spark, SEGMENTS_GOLDEN, "segments"), f"{base}/segments")
    with pytest.raises(ValueError, match="price"):
        run_snapshot_job(spark, f"{base}/listings", f"{base}/segments", f"{base}/out", "k7salt")


def test_pseudonymized_output_has_no_personal_columns(spark):
    from rentscope.functions import pii_columns
    from rentscope.operators.privacy import pseudonymize_listings

    out = pseudonymize_listings(frame(spark, LISTINGS_GOLDEN, "listings"), "k7salt")
    assert pii_columns(out) == []
    assert out.columns[-1] == "host_key"
    assert out.select(F.count_distinct("host_key")).first()[0] == 8
