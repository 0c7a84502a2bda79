"""Tables stored as folders of part files, and versions of the stored summary."""

import pytest
from pyspark.sql import functions as F

from rentscope.plans import refresh, snapshot, streams, warehouse
from rentscope.session import workspace
from rentscope.sources import read_table
from rentscope.streaming.common import read_stream
from rentscope.streaming.reviews import review_upsert_stream
from rentscope import schemas
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def parts(spark, data_dir, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("neighbourhood", "listing", "calendar_day", "review"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stored_as", ["parts", "single files"])
def test_streams_read_all_rows(spark, data_dir, parts, stored_as):
    folder = parts if stored_as == "parts" else f"{data_dir}/sf0.001"
    reviews = spark.read.parquet(f"{folder}/review.parquet")
    pairs = [
        (streams.review_counts_stream, warehouse.review_counts(spark, folder)),
        (streams.calendar_rates_stream, warehouse.calendar_availability(spark, folder)),
        (streams.ops_summary_continuous, warehouse.ops_summary(spark, folder)),
        (streams.distinct_review_counts_stream,
         reviews.groupBy("listing_id").agg(F.count_distinct("review_id").alias("reviews"))),
        (streams.monthly_reviews_stream,
         reviews.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(F.count("*").alias("reviews"))),
        (streams.review_upsert_stream, reviews.dropDuplicates(["review_id"])),
    ]
    for stream, batch in pairs:
        want = batch.collect()
        assert want
        assert_rows_equal(stream(spark, folder).collect(), want)


def test_new_stream_over_existing_target_loses_and_repeats_nothing(spark, parts, tmp_path):
    reviews = spark.read.parquet(f"{parts}/review.parquet").dropDuplicates(["review_id"])
    inbox, target = f"{tmp_path}/inbox", f"{tmp_path}/target"
    reviews.where("review_id % 2 = 0").write.parquet(inbox)
    review_upsert_stream(spark, read_stream(spark, inbox, schemas.REVIEW), target, f"{tmp_path}/first")
    reviews.write.mode("append").parquet(inbox)
    got = review_upsert_stream(spark, read_stream(spark, inbox, schemas.REVIEW), target, f"{tmp_path}/second")
    assert_rows_equal(got.select("review_id").collect(), reviews.select("review_id").collect())


def test_stored_summary_is_rebuilt_only_for_changed_tables(spark, parts):
    earlier = refresh.dashboard_feed(spark, parts)
    first = refresh.current_version(spark, parts)
    assert refresh.current_version(spark, parts) == first and not first[2]
    spark.read.parquet(f"{parts}/review.parquet").limit(5).write.mode("append").parquet(f"{parts}/review.parquet")
    assert refresh.current_version(spark, parts)[2]
    assert earlier.count() > 0  # still readable after the rebuild


@pytest.mark.parametrize("lacking", [0, 2, None])
@pytest.mark.parametrize("name, column", [("calendar_day", "available"), ("listings", "price")])
def test_column_missing_from_any_part_file_is_named(spark, data_dir, tmp_path, lacking, name, column):
    path = f"{tmp_path}/{name}.parquet"
    rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    for part in range(3):  # in the first file, in the last one, in all
        one = rows.drop(column) if lacking in (part, None) else rows
        one.coalesce(1).write.parquet(f"{path}/part={part}")
    if name == "listings":
        assert column not in read_table(spark, str(tmp_path), name).columns
        found = snapshot.snapshot_input_check(spark, str(tmp_path)).collect()
        assert column in str(found)
    else:
        with pytest.raises(ValueError, match=column):
            read_table(spark, str(tmp_path), name)


def test_table_that_changes_is_looked_at_again(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/calendar_day.parquet")
    rows.write.parquet(f"{tmp_path}/calendar_day.parquet")
    assert read_table(spark, str(tmp_path), "calendar_day").count() == rows.count()
    rows.limit(1).drop("price").write.mode("append").parquet(f"{tmp_path}/calendar_day.parquet")
    with pytest.raises(ValueError, match="price"):
        read_table(spark, str(tmp_path), "calendar_day")


def test_personal_column_in_one_part_file_is_found(spark, data_dir, tmp_path):
    for name in snapshot.SCREENED_TABLES:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").drop("host_name")
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    extra = spark.read.parquet(f"{data_dir}/sf0.001/listings.parquet").limit(3)
    extra.coalesce(1).write.mode("append").parquet(f"{tmp_path}/listings.parquet")
    found = {(r[0], r[1]) for r in snapshot.pii_column_check(spark, str(tmp_path)).collect()}
    assert ("listings", "host_name") in found


def test_missing_salt_is_refused(spark, monkeypatch):
    monkeypatch.delenv(snapshot.SALT_VARIABLE, raising=False)
    salt = spark.conf.get(snapshot.SALT_SETTING)
    spark.conf.unset(snapshot.SALT_SETTING)
    try:
        with pytest.raises(ValueError, match="salt"):
            snapshot.pseudonym_salt(spark)
    finally:
        spark.conf.set(snapshot.SALT_SETTING, salt)


def test_workspace_of_a_uri_is_the_same_from_any_folder(spark, tmp_path, monkeypatch):
    here = workspace(spark, "s3a://bucket/rentals")
    monkeypatch.chdir(tmp_path)
    assert workspace(spark, "s3a://bucket/rentals/") == here
