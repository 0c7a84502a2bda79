"""Versioned tables, and the jobs that keep one, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators import calendar
from rentscope.operators.ops import ops_summary
from rentscope.plans import streams, warehouse
from rentscope.session import workspace
from rentscope.sources.files import names_under, subfolders
from rentscope.sources.tables import read_tables
from rentscope.sources.versioned import KEPT_VERSIONS, Manifest, VersionedTable
from rentscope.streaming.common import read_stream
from rentscope.streaming.continuous import ops_summary_continuous
from rentscope.streaming.reviews import BUCKET_FOLDERS, review_counts_stream, review_upsert_stream
from tests.compare import assert_rows_equal
from tests.fixtures import frame


def day(month, number, year=2024):
    return dt.date(year, month, number)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_parts_change_alone_and_earlier_results_stay(spark, table):
    rows = lambda values: spark.createDataFrame(values, "k string, v int")
    schema = rows([("a", 1)]).select("v").schema
    assert table.read(schema).count() == 0
    first = table.commit(table.current(), table.write(rows([("a", 1), ("b", 2)]), "k"), ("stream", 4))
    earlier = table.read(schema)
    table.commit(first, table.write(rows([("b", 3)]), "k"))
    now = VersionedTable(spark, table.path)
    assert sorted(r[0] for r in now.read(schema).collect()) == [1, 3]
    assert sorted(r[0] for r in earlier.collect()) == [1, 2]
    assert [r[0] for r in now.read(schema, ["b", "none"]).collect()] == [3]
    assert now.current().batches == {"stream": 4}


def test_unfinished_changes_are_not_seen_and_writers_do_not_cross(spark, table):
    rows = spark.range(3)
    first = table.commit(Manifest(), table.write_part(rows, "all"))
    other = VersionedTable(spark, table.path)
    other.write_part(spark.range(9), "all")  # never committed
    assert other.read(rows.schema).count() == 3
    other.commit(first, other.write_part(spark.range(5), "all"))
    with pytest.raises(FileExistsError):
        table.commit(first, table.write_part(spark.range(7), "all"))
    assert table.read(rows.schema).count() == 5


def test_a_long_run_keeps_few_versions(spark, table):
    for n in range(12):
        table.commit(table.current(), table.write_part(spark.range(n), "all"))
    assert table.read(spark.range(1).schema).count() == 11
    assert len(subfolders(spark, f"{table.path}/data")) <= KEPT_VERSIONS
    assert len([n for n in names_under(spark, f"{table.path}/manifests") if n.endswith(".json")]) <= KEPT_VERSIONS


def test_calendar_upsert_replaces_days_and_keeps_the_rest(spark, table):
    price = Decimal("10.00")
    old = [(1, day(1, 5), True, price), (1, day(1, 6), True, price), (2, day(2, 1), False, None), (1, day(12, 31, 2023), None, None)]
    new = [(1, day(1, 6), False, Decimal("12.00")), (3, day(3, 1), True, None), (1, day(1, 6), None, Decimal("99.00"))]
    first = calendar.merge_calendar_into(frame(spark, old, "calendar_day"), table)
    before = table.current()
    second = calendar.merge_calendar_into(frame(spark, new, "calendar_day"), table)
    assert_rows_equal(second.collect(), [old[0], new[0], old[2], old[3], new[1]])
    assert_rows_equal(first.collect(), old)  # read after the second run
    after = table.current().parts
    assert {m for m in after if after[m] != before.parts.get(m)} == {"2024-01", "2024-03"}


@pytest.mark.parametrize("job", [warehouse.calendar_upsert, warehouse.orphan_rows_report, streams.review_counts_stream])
def test_first_result_is_readable_after_a_second_run(spark, data_dir, tmp_path, job):
    folder = str(tmp_path)
    for name in warehouse.WAREHOUSE:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = job(spark, folder)
    want = job(spark, f"{data_dir}/sf0.001").collect()
    for name in ("calendar_day", "review"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(9).write.mode("append").parquet(f"{folder}/{name}.parquet")
    job(spark, folder).collect()
    assert_rows_equal(first.collect(), want)


def test_quarantine_holds_the_dropped_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    counts = {(r[0], r[1]): r[2] for r in warehouse.orphan_rows_report(spark, folder).collect()}
    t = read_tables(spark, folder, warehouse.WAREHOUSE)
    rows = VersionedTable(spark, workspace(spark, folder, "quarantine", "review")).read(schemas.REVIEW)
    known = {r[0] for r in t["listing"].select("listing_id").collect()}
    lost = [r for r in t["review"].collect() if r["listing_id"] not in known]
    assert lost and counts[("review", "unknown_listing")] == len(lost)
    assert_rows_equal(rows.collect(), lost)


@pytest.fixture(scope="module")
def deliveries(spark, data_dir, tmp_path_factory):
    """Fifty small deliveries of calendar and review rows; copies of reviews come in others."""
    folder = tmp_path_factory.mktemp("deliveries")
    tables = read_tables(spark, f"{data_dir}/sf0.001", warehouse.WAREHOUSE)
    for name in ("calendar_day", "review"):
        rows = tables[name].limit(1500)
        rows = rows.unionByName(rows.limit(200)) if name == "review" else rows
        rows.repartition(50).write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.schema(tables[name].schema).parquet(f"{folder}/{name}")
    return folder, tables


def stream(spark, deliveries, name, files=1):
    return read_stream(spark, f"{deliveries[0]}/{name}", schemas.TABLES[name], max_files_per_trigger=files)


def test_many_review_deliveries_leave_few_folders(spark, deliveries, tmp_path):
    target, tables = f"{tmp_path}/reviews", deliveries[1]
    got = review_upsert_stream(spark, stream(spark, deliveries, "review"), target, f"{tmp_path}/ck", bucket_ids=1500)
    assert_rows_equal(got.collect(), tables["review"].dropDuplicates(["review_id"]).collect())
    parts = VersionedTable(spark, target).current().parts
    assert len(parts) > 1 and max(map(len, parts.values())) <= BUCKET_FOLDERS
    assert len(subfolders(spark, f"{target}/data")) <= len(parts) * BUCKET_FOLDERS + KEPT_VERSIONS


def test_a_delivery_reads_only_the_buckets_it_touches(spark, tmp_path, monkeypatch):
    review = lambda ids: frame(spark, [(i, 1, day(1, 1), 5, "n", "c") for i in ids], "review")
    inbox, target = f"{tmp_path}/in", f"{tmp_path}/out"
    run = lambda: review_upsert_stream(spark, read_stream(spark, inbox, schemas.REVIEW), target, f"{tmp_path}/ck", bucket_ids=10)
    review(range(50)).write.parquet(inbox)
    assert run().count() == 50
    asked = []
    read = VersionedTable.read
    monkeypatch.setattr(VersionedTable, "read", lambda self, schema, parts=None, manifest=None: asked.append(parts) or read(self, schema, parts, manifest))
    review([44, 49, 52]).write.mode("append").parquet(inbox)
    assert run().count() == 51
    assert sorted(asked[0]) == ["4", "5"] and asked[1:] == [None]


def test_many_deliveries_keep_the_summary_small(spark, deliveries, tmp_path):
    tables = deliveries[1]
    run = lambda ck: ops_summary_continuous(
        spark, stream(spark, deliveries, "calendar_day", 5), stream(spark, deliveries, "review", 5),
        lambda: (tables["listing"], tables["neighbourhood"]), f"{tmp_path}/summary", f"{tmp_path}/{ck}",
    )
    want = ops_summary(*(tables[name] for name in warehouse.WAREHOUSE)).collect()
    assert_rows_equal(run("first").collect(), want, ordered=True)
    assert len(subfolders(spark, f"{tmp_path}/summary/data")) <= 3 * KEPT_VERSIONS
    assert_rows_equal(run("second").collect(), want, ordered=True)  # a fresh stream counts nothing twice


def test_readers_meet_a_whole_result_while_a_stream_runs(spark, deliveries, tmp_path):
    review_counts_stream(spark, stream(spark, deliveries, "review", 10), f"{tmp_path}/counts", f"{tmp_path}/ck")
    table = VersionedTable(spark, f"{tmp_path}/counts")
    assert len(table.current().parts["result"]) == 1
    total = table.read(spark.range(1).select(F.col("id").alias("total_reviews")).schema).agg(F.sum("total_reviews")).first()[0]
    assert total == deliveries[1]["review"].count()
