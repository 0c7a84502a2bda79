import uuid

import pytest
from pyspark.sql import functions as F

from rentscope.operators import ops
from rentscope.operators.quality import QualityError
from rentscope.plans.refresh import Store, published_summary, read_audit, refresh_summary
from rentscope.session import shared_root
from tests.compare import assert_rows_equal
from tests.fixtures import CALENDAR_EDGE, LISTING_EDGE, NEIGHBOURHOOD_EDGE, REVIEW_EDGE, frame


def _summary(spark):
    return ops.ops_summary(
        frame(spark, LISTING_EDGE, "listing"),
        frame(spark, NEIGHBOURHOOD_EDGE, "neighbourhood"),
        frame(spark, CALENDAR_EDGE, "calendar_day"),
        frame(spark, REVIEW_EDGE, "review"),
        with_calendar_price=True,
    )


def _store(spark):
    tag = uuid.uuid4().hex[:8]
    return Store(f"refresh_{tag}", f"{shared_root(spark)}/refresh-{tag}")


def test_passing_refresh_publishes_and_audits(spark):
    store = _store(spark)
    assert published_summary(spark, store) is None
    result = refresh_summary(spark, _summary(spark), store)
    assert result.passed and result.row_count == 2 and result.col_count == 10
    assert_rows_equal(published_summary(spark, store).collect(), _summary(spark).collect(), ordered=True)
    again = refresh_summary(spark, _summary(spark), store)
    assert again.version != result.version
    assert_rows_equal(published_summary(spark, store).collect(), _summary(spark).collect(), ordered=True)
    audit = read_audit(spark, store).collect()
    assert [r.status for r in audit] == ["published", "published"]


def test_failing_refresh_keeps_previous_version(spark):
    store = _store(spark)
    refresh_summary(spark, _summary(spark), store)
    before = published_summary(spark, store).collect()
    broken = _summary(spark).withColumn("availability_30_rate", F.lit(1.5))
    with pytest.raises(QualityError):
        refresh_summary(spark, broken, store)
    assert_rows_equal(published_summary(spark, store).collect(), before, ordered=True)
    audit = read_audit(spark, store).orderBy("checked_at").collect()
    assert [(r.status, r.passed, r.bad_availability) for r in audit] == [
        ("published", True, 0),
        ("rejected", False, 2),
    ]


def test_published_version_is_found_again_from_the_audit(spark):
    store = _store(spark)
    refresh_summary(spark, _summary(spark), store)
    spark.sql(f"DROP VIEW `{store.schema}`.`ops_summary_published`")
    spark.sql(f"DROP SCHEMA `{store.schema}` CASCADE")
    again = published_summary(spark, store)
    assert_rows_equal(again.collect(), _summary(spark).collect(), ordered=True)
