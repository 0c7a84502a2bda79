"""Plan shape: built-in expressions only, no all-pairs joins, filters and pruning at the scan."""

import pytest

from rentscope.plans import snapshot, warehouse

JOBS = {
    "snapshot_summary": snapshot.snapshot_summary,
    "host_portfolio": snapshot.host_portfolio,
    "ops_summary": warehouse.ops_summary,
    "ops_summary_history": warehouse.ops_summary_history,
    "listing_metrics": warehouse.listing_metrics,
    "monthly_reviews": warehouse.monthly_reviews,
    "room_type_summary": warehouse.room_type_summary,
    "calendar_trailing": warehouse.calendar_trailing,
    "daily_availability": warehouse.daily_availability,
    "card_listings": warehouse.card_listings,
    "segments_lookup_check": snapshot.segments_lookup_check,
    "review_dedup": warehouse.review_dedup,
    "host_listing_reconciliation": warehouse.host_listing_reconciliation,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_all_pairs_join(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.01"))
    assert not [w for w in FORBIDDEN if w in plan], plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_trailing_window_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(warehouse.calendar_trailing(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThanOrEqual(date," in plan


def test_summary_reads_only_needed_columns(spark, data_dir):
    plan = _plan(warehouse.ops_summary(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<listing_id:bigint>" in plan
    assert "comments" not in plan and "title" not in plan


def test_review_dedup_is_hash_aggregated(spark, data_dir):
    plan = _plan(warehouse.review_dedup(spark, f"{data_dir}/sf0.01"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_listing_card_reads_no_facts(spark, data_dir):
    plan = _plan(warehouse.card_listings(spark, f"{data_dir}/sf0.01"))
    assert "calendar_day.parquet" not in plan and "review.parquet" not in plan


def test_reviews_are_combined_before_the_join(spark, data_dir):
    df = warehouse.monthly_reviews(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join")
    assert join_at >= 0 and "Aggregate" in plan[join_at:]


def test_review_words_are_counted_once(spark, data_dir):
    plan = _plan(warehouse.neighbourhood_review_terms(spark, f"{data_dir}/sf0.01"))
    assert plan.partition("Initial Plan")[0].count("Generate explode") == 1
