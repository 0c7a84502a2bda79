"""Data-quality rules, written as violation counts.

Every rule counts violating rows in one aggregate over the checked table; NULL
measures never violate and range bounds are inclusive. Only the one-row result of
such an aggregate is ever brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions import PII_COLUMNS, pii_columns, pseudonym
from rentscope.schemas import OPS_SUMMARY_COLUMNS, SNAPSHOT_SUMMARY_COLUMNS

# Output rules of the snapshot summary, in the order they are applied.
SNAPSHOT_RULES = (
    "not_empty",
    "required_columns",
    "no_personal_data",
    "null_neighbourhood",
    "positive_listings",
    "non_negative_price",
    "availability_range",
)

# Bounds of the mean days available in the next year.
AVAILABILITY_DAYS = (0, 365)
# Bounds of an availability rate.
RATE_BOUNDS = (0, 1)


class QualityError(ValueError):
    """A checked table broke a rule; ``rule`` names the first one broken."""

    def __init__(self, rule: str, message: str):
        super().__init__(message)
        self.rule = rule


def _count_if_present(df: DataFrame, column: str, predicate) -> F.Column:
    if column not in df.columns:
        return F.lit(0).cast("bigint")
    return F.count_if(predicate(F.col(column))).cast("bigint")


def snapshot_checks(summary: DataFrame, required: Sequence[str] = SNAPSHOT_SUMMARY_COLUMNS) -> DataFrame:
    """One row per snapshot rule: position, violations, passed, and first_failure.

    Rules on a column the summary lacks count 0; the required-columns rule reports it.
    """
    missing = len([c for c in required if c not in summary.columns])
    leaks = len(pii_columns(summary, PII_COLUMNS))
    lo, hi = AVAILABILITY_DAYS
    counts = summary.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("not_empty"),
        F.lit(missing).cast("bigint").alias("required_columns"),
        F.lit(leaks).cast("bigint").alias("no_personal_data"),
        _count_if_present(summary, "neighbourhood", lambda c: c.isNull()).alias("null_neighbourhood"),
        _count_if_present(summary, "num_listings", lambda c: c <= 0).alias("positive_listings"),
        _count_if_present(summary, "avg_price", lambda c: c < 0).alias("non_negative_price"),
        _count_if_present(summary, "availability_365_avg", lambda c: (c < lo) | (c > hi)).alias(
            "availability_range"
        ),
    )
    rules = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(r).alias("rule"), F.col(r).alias("violations"))
            for i, r in enumerate(SNAPSHOT_RULES, 1)
        ]
    )
    first = F.least(*[F.when(F.col(r) > 0, F.lit(i)) for i, r in enumerate(SNAPSHOT_RULES, 1)])
    return (
        counts.select(F.inline(rules), first.alias("_first"))
        .select(
            "position",
            "rule",
            "violations",
            (F.col("violations") == 0).alias("passed"),
            F.coalesce(F.col("position") == F.col("_first"), F.lit(False)).alias("first_failure"),
        )
        .orderBy("position")
    )


def validate_snapshot_summary(summary: DataFrame) -> None:
    """Raise ``QualityError`` on the first snapshot rule the summary breaks."""
    failing = snapshot_checks(summary).where("first_failure").select("rule", "violations").first()
    if failing is not None:
        raise QualityError(
            failing["rule"], f"snapshot summary fails {failing['rule']}: {failing['violations']} violation(s)"
        )


def ops_checks(summary: DataFrame) -> DataFrame:
    """One row of rule counts for the operational summary and the pass decision.

    The all-history rate is deliberately not range-checked.
    """
    lo, hi = RATE_BOUNDS
    rate = F.col("availability_30_rate")
    return summary.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("neighbourhood").isNull()).alias("null_neighbourhoods"),
        F.count_if(F.col("avg_price") < 0).alias("bad_prices"),
        F.count_if((rate < lo) | (rate > hi)).alias("bad_availability"),
    ).withColumn(
        "passed",
        (F.col("row_count") > 0)
        & (F.col("null_neighbourhoods") == 0)
        & (F.col("bad_prices") == 0)
        & (F.col("bad_availability") == 0),
    )


def summary_consistency_check(
    direct: DataFrame, stored: DataFrame, columns: Sequence[str] = OPS_SUMMARY_COLUMNS
) -> DataFrame:
    """One row comparing two summaries by neighbourhood over ``columns``.

    mismatched counts names on one side only and names whose values differ, with NULL
    equal to NULL.
    """
    key = columns[0]
    a = direct.select(*[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    b = stored.select(*[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    both = a.join(b, a[f"a_{key}"].eqNullSafe(b[f"b_{key}"]), "full_outer")
    same = None
    for c in columns:
        eq = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else same & eq
    one_side = F.col("_in_a").isNull() | F.col("_in_b").isNull()
    return both.agg(
        F.count_if(F.col("_in_a")).alias("direct_rows"),
        F.count_if(F.col("_in_b")).alias("stored_rows"),
        F.count_if(one_side | ~same).alias("mismatched"),
    ).withColumn(
        "equal", (F.col("mismatched") == 0) & (F.col("direct_rows") == F.col("stored_rows"))
    )


def orphan_rows(
    listing: DataFrame, neighbourhood: DataFrame, calendar: DataFrame, review: DataFrame
) -> dict[tuple[str, str], DataFrame]:
    """Rows the summary's joins drop, keyed by (table, reason).

    The anti joins probe the listing and neighbourhood dimensions; Spark broadcasts
    them under its size threshold, and adaptive execution splits a hot listing's
    partition otherwise.
    """
    known_nb = neighbourhood.select("neighbourhood_id")
    known_listing = listing.select("listing_id")
    return {
        ("listing", "null_neighbourhood_id"): listing.where(F.col("neighbourhood_id").isNull()),
        ("listing", "unknown_neighbourhood_id"): listing.where(F.col("neighbourhood_id").isNotNull()).join(
            known_nb, "neighbourhood_id", "left_anti"
        ),
        ("calendar_day", "unknown_listing"): calendar.join(known_listing, "listing_id", "left_anti"),
        ("review", "unknown_listing"): review.join(known_listing, "listing_id", "left_anti"),
    }


def count_orphans(groups: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per (table, reason) with its row count, present even when 0."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), "row_count"
        )
        for (table, reason), df in groups.items()
    ]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def orphan_rows_report(
    listing: DataFrame, neighbourhood: DataFrame, calendar: DataFrame, review: DataFrame
) -> DataFrame:
    return count_orphans(orphan_rows(listing, neighbourhood, calendar, review))


def host_listing_reconciliation(host: DataFrame, listing: DataFrame, salt: str, key_length: int = 12) -> DataFrame:
    """Per host: the listing count the source reports against listings in the warehouse.

    Every host id found in either table gets one row, keyed by its salted pseudonym:
    reported_listings is the host table's count (NULL when the host has no row or no
    count), warehouse_listings the listings that name the host (0 when none), and
    difference the second minus the first (NULL when nothing is reported). Listings are
    counted per host map-side before the join, so a host holding a large share of
    listings reaches the join as one row per task.
    """
    counted = (
        listing.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("warehouse_listings"))
    )
    reported = host.select("host_id", F.col("host_listings_count").alias("reported_listings"))
    joined = reported.join(counted, "host_id", "full_outer")
    warehouse = F.coalesce(F.col("warehouse_listings"), F.lit(0)).cast("bigint")
    return joined.select(
        pseudonym(F.col("host_id"), salt, key_length).alias("host_key"),
        "reported_listings",
        warehouse.alias("warehouse_listings"),
        (warehouse - F.col("reported_listings")).cast("bigint").alias("difference"),
    )
