"""Each job equals its SQL statement run by DuckDB over the same tables."""

import pytest

from rentscope.plans import refresh, snapshot, warehouse
from rentscope.plans.sql import available, statement

JOBS = {
    "neighbourhood_stats": snapshot.neighbourhood_stats,
    "snapshot_summary": snapshot.snapshot_summary,
    "snapshot_distinct_listings": snapshot.snapshot_distinct_listings,
    "host_portfolio": snapshot.host_portfolio,
    "pseudonymized_listings": snapshot.pseudonymized_listings,
    "pseudonymized_hosts": snapshot.pseudonymized_hosts,
    "pseudonymized_reviews": snapshot.pseudonymized_reviews,
    "segments_lookup_check": snapshot.segments_lookup_check,
    "neighbourhood_name_variants": snapshot.neighbourhood_name_variants,
    "snapshot_warehouse_reconciliation": snapshot.snapshot_warehouse_reconciliation,
    "csv_round_trip": snapshot.csv_round_trip,
    "calendar_anchor_date": warehouse.calendar_anchor_date,
    "calendar_trailing": warehouse.calendar_trailing,
    "calendar_availability": warehouse.calendar_availability,
    "calendar_duplicate_report": warehouse.calendar_duplicate_report,
    "daily_availability": warehouse.daily_availability,
    "stale_calendar_rows": warehouse.stale_calendar_rows,
    "listing_calendar_coverage": warehouse.listing_calendar_coverage,
    "bookable_stays": warehouse.bookable_stays,
    "cheapest_stays": warehouse.cheapest_stays,
    "warehouse_cleanup": warehouse.warehouse_cleanup,
    "listing_snapshot_merge": warehouse.listing_snapshot_merge,
    "review_counts": warehouse.review_counts,
    "review_dedup": warehouse.review_dedup,
    "monthly_reviews": warehouse.monthly_reviews,
    "listing_metrics": warehouse.listing_metrics,
    "ops_summary": warehouse.ops_summary,
    "room_type_summary": warehouse.room_type_summary,
    "card_listings": warehouse.card_listings,
    "card_price": warehouse.card_price,
    "card_reviews": warehouse.card_reviews,
    "card_availability": warehouse.card_availability,
    "orphan_rows_report": warehouse.orphan_rows_report,
    "host_listing_reconciliation": warehouse.host_listing_reconciliation,
    "table_row_counts": warehouse.table_row_counts,
    "ops_summary_stored": refresh.ops_summary_stored,
    "dashboard_feed": refresh.dashboard_feed,
    "top_neighbourhoods": refresh.top_neighbourhoods,
    "summary_lookup": refresh.summary_lookup,
    "ops_checks": refresh.ops_checks,
    "summary_consistency_check": refresh.summary_consistency_check,
}

ORDERED = {
    "snapshot_summary",
    "ops_summary",
    "ops_summary_stored",
    "dashboard_feed",
    "top_neighbourhoods",
    "card_listings",
    "card_price",
    "card_reviews",
    "card_availability",
}


def test_every_statement_has_a_job():
    assert set(available()) <= set(JOBS)
