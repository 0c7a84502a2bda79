"""Operational per-neighbourhood summary of the rental warehouse.

Plan shape: calendar rows and review rows are each reduced to one row per listing
first (one fused aggregate for both calendar windows, one count for reviews). Those
per-listing tables come out hash-partitioned by listing id, so joining them to the
listing dimension shuffles only the listing side. Listings attach their
neighbourhood name through the fixed-size neighbourhood lookup, which Spark
broadcasts under its size threshold. The roll-up reduces listings to one row per
name and distinct price (combined map-side, so a hot name spreads over tasks by
price); one running-count window over those rows gives the exact median and their
sums give every other measure. The joins and the roll-up are one SQL statement over
the per-listing tables, which Spark analyzes once.

Names, not ids, define groups: ids sharing a name merge and a NULL name is a group.
Means of prices, nights and reviews per listing are rounded half away from zero from
their exact numerator and denominator; rates and calendar prices are means of exact
per-listing decimals rounded the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.medians import median_rollup_sql
from rentscope.functions.rounding import (
    exact_ratio_sql,
    mean_half_away_sql,
    round_half_away_sql,
)
from rentscope.operators.calendar import (
    TRAILING_DAYS,
    date_literal_sql,
    latest_date,
    listing_calendar_counters,
    window_price_sql,
)
from rentscope.operators.reviews import review_counts

# Rank accuracy of the approximate median: rank error at most n / this value.
APPROX_MEDIAN_ACCURACY = 10_000
# Month ends covered by the summary backfill.
HISTORY_MONTHS = 12


def largest_first_small(df: DataFrame) -> DataFrame:
    """Order one row per neighbourhood by listing count, then name; a NULL name sorts last.

    Neighbourhoods are a fixed, small set, so the rows are gathered into one partition
    and sorted there, which saves the sampling pass of a distributed sort.
    """
    return df.repartition(1).sortWithinPartitions(F.desc("num_listings"), F.asc_nulls_last("neighbourhood"))


def warehouse_listings(listing: DataFrame, neighbourhood: DataFrame) -> DataFrame:
    """Listings whose neighbourhood id is known, with that neighbourhood's name."""
    names = neighbourhood.selectExpr("neighbourhood_id", "name AS neighbourhood")
    return listing.join(names, "neighbourhood_id", "inner")


@dataclass
class _Measured:
    """SQL of the per-listing measures (named ``measured``) and the frames it reads."""

    ctes: str
    frames: dict[str, DataFrame]
    has_calendar: bool
    has_reviews: bool


def _measured(
    listing: DataFrame,
    neighbourhood: DataFrame,
    calendar: DataFrame | None,
    review: DataFrame | None,
    anchor: Column | None,
    counters: DataFrame | None,
    reviews_per_listing: DataFrame | None,
) -> _Measured:
    frames = {"listing": listing, "neighbourhood": neighbourhood}
    cols = ["m.listing_id", "m.neighbourhood", "m.listing_price", "m.minimum_nights", "m.room_type"]
    joins = []
    has_calendar = calendar is not None or counters is not None
    has_reviews = review is not None or reviews_per_listing is not None
    if has_calendar:
        frames["counters"] = counters if counters is not None else listing_calendar_counters(calendar, anchor)
        joins.append("LEFT JOIN {counters} c ON c.listing_id = m.listing_id")
        cols += [
            f"coalesce({exact_ratio_sql('c.available_window', 'c.rows_window')}, 0) AS rate_30",
            f"coalesce({exact_ratio_sql('c.available_all', 'c.rows_all')}, 0) AS rate_365",
            f"{window_price_sql('c.price_cents_window', 'c.priced_window')} AS price_30",
        ]
    if has_reviews:
        frames["reviews"] = reviews_per_listing if reviews_per_listing is not None else review_counts(review)
        joins.append("LEFT JOIN {reviews} rv ON rv.listing_id = m.listing_id")
        cols.append("CAST(coalesce(rv.total_reviews, 0) AS BIGINT) AS total_reviews")
    ctes = f"""
        named AS (
            SELECT l.listing_id, n.name AS neighbourhood, l.listing_price, l.minimum_nights, l.room_type
            FROM {{listing}} l JOIN {{neighbourhood}} n ON l.neighbourhood_id = n.neighbourhood_id
        ),
        measured AS (SELECT {", ".join(cols)} FROM named m {" ".join(joins)})
    """
    return _Measured(ctes, frames, has_calendar, has_reviews)


def listing_metrics(
    listing: DataFrame, neighbourhood: DataFrame, calendar: DataFrame, review: DataFrame
) -> DataFrame:
    """The per-listing table under the operational summary, with double measures."""
    m = _measured(listing, neighbourhood, calendar, review, None, None, None)
    return listing.sparkSession.sql(
        f"""
        WITH {m.ctes}
        SELECT listing_id, neighbourhood, listing_price, minimum_nights,
            CAST(rate_30 AS DOUBLE) AS availability_30_rate,
            CAST(rate_365 AS DOUBLE) AS availability_365_rate,
            CAST(price_30 AS DOUBLE) AS avg_calendar_price_30,
            total_reviews
        FROM measured
        """,
        **m.frames,
    )


def ops_summary(
    listing: DataFrame,
    neighbourhood: DataFrame,
    calendar: DataFrame | None = None,
    review: DataFrame | None = None,
    with_calendar_price: bool = False,
    counters: DataFrame | None = None,
    reviews_per_listing: DataFrame | None = None,
) -> DataFrame:
    """The operational summary, largest neighbourhoods first.

    Leaving out ``calendar`` or ``review`` leaves out the measures built from them,
    so a dashboard card that needs only listing counts never reads the facts.
    ``counters`` and ``reviews_per_listing`` replace the raw facts with maintained
    per-listing tables: :func:`listing_calendar_counters`, and listing_id with total_reviews.

    The per-listing fact tables are built first; the joins, the roll-up and the
    median are then one SQL statement over them, which Spark analyzes once. Sums and
    the median come from one reduction per neighbourhood and price (see
    :func:`median_rollup_sql`), so no second branch is joined back.
    """
    m = _measured(listing, neighbourhood, calendar, review, None, counters, reviews_per_listing)
    partials = [
        ("num_listings", "count(listing_id)"),
        ("_price_total", "sum(listing_price)"),
        ("_price_n", "count(listing_price)"),
        ("_nights_total", "sum(minimum_nights)"),
        ("_nights_n", "count(minimum_nights)"),
    ]
    cols = [
        "neighbourhood",
        "num_listings",
        f"{mean_half_away_sql('_price_total', '_price_n', 2, total_scale=2)} AS avg_price",
        "CAST(_median AS DOUBLE) AS median_price",
        f"{mean_half_away_sql('_nights_total', '_nights_n', 2)} AS avg_minimum_nights",
    ]
    if m.has_reviews:
        partials.append(("total_reviews", "sum(total_reviews)"))
        cols += [
            "CAST(coalesce(total_reviews, 0) AS BIGINT) AS total_reviews",
            f"{mean_half_away_sql('coalesce(total_reviews, 0)', 'num_listings', 2)} AS reviews_per_listing",
        ]
    if m.has_calendar:
        partials += [
            ("_rate_30", "sum(rate_30)"),
            ("_rate_365", "sum(rate_365)"),
            ("_price_30", "sum(coalesce(price_30, 0))"),
        ]
        cols += [
            f"{round_half_away_sql('_rate_30 / num_listings', 4)} AS availability_30_rate",
            f"{round_half_away_sql('_rate_365 / num_listings', 4)} AS availability_365_rate",
        ]
        if with_calendar_price:
            cols.append(f"{round_half_away_sql('_price_30 / num_listings', 2)} AS avg_calendar_price_30")
    statement = f"""
        WITH {m.ctes},
        rolled AS ({median_rollup_sql("measured", ["neighbourhood"], "listing_price", partials, "_median")})
        SELECT {", ".join(cols)} FROM rolled
    """
    return largest_first_small(listing.sparkSession.sql(statement, **m.frames))


def room_type_summary(listing: DataFrame, neighbourhood: DataFrame) -> DataFrame:
    """Per neighbourhood name and room type: listings, mean and exact median price."""
    partials = [("num_listings", "count(1)"), ("_total", "sum(listing_price)"), ("_n", "count(listing_price)")]
    rolled = median_rollup_sql("{base}", ["neighbourhood", "room_type"], "listing_price", partials, "_median")
    return listing.sparkSession.sql(
        f"""
        SELECT neighbourhood, room_type, num_listings,
            {mean_half_away_sql('_total', '_n', 2, total_scale=2)} AS avg_price,
            CAST(_median AS DOUBLE) AS median_price
        FROM ({rolled}) AS rolled
        """,
        base=warehouse_listings(listing, neighbourhood),
    )


def approx_median_price(
    listing: DataFrame, neighbourhood: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY
) -> DataFrame:
    """Per neighbourhood name: exact listing count and an approximate median price.

    Uses Spark's mergeable quantile sketch: memory per group is bounded by
    ``accuracy``, the answer is a price that occurs in the group, and its rank is off
    by at most n / ``accuracy`` (exact for groups up to about that size).
    """
    base = warehouse_listings(listing, neighbourhood)
    return base.groupBy("neighbourhood").agg(
        F.expr("count(1) AS num_listings"),
        F.expr(f"CAST(percentile_approx(listing_price, 0.5, {accuracy}) AS DOUBLE) AS approx_median_price"),
    )


def ops_summary_history(
    listing: DataFrame,
    neighbourhood: DataFrame,
    calendar: DataFrame,
    review: DataFrame,
    months: int = HISTORY_MONTHS,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Backfill of the window measures as of each of the last ``months`` month ends.

    Month ends are the last day of the latest calendar month and of the months before
    it. Each calendar row can fall in the window of at most two month ends (its own and
    the next), so rows are tagged with those candidates and aggregated per listing and
    month end in one pass: no range join. Reviews are counted per listing and month,
    then credited to every month end on or after their month. The latest date enters
    the statement as a literal, so the date bounds reach both parquet scans.
    """
    latest = date_literal_sql(latest_date(calendar))
    first = f"last_day(add_months({latest}, {-(months - 1)}))"
    last = f"last_day({latest})"
    rate = f"coalesce({exact_ratio_sql('c._available', 'c._rows')}, 0)"
    price = f"coalesce({window_price_sql('c._cents', 'c._priced')}, 0)"
    statement = f"""
        WITH cal AS (
            SELECT listing_id, as_of, count(1) AS _rows,
                count_if(coalesce(available, false)) AS _available,
                sum(CAST(price * 100 AS BIGINT)) AS _cents, count(price) AS _priced
            FROM (
                SELECT listing_id, date, available, price,
                    explode(array(last_day(date), last_day(add_months(date, 1)))) AS as_of
                FROM {{calendar}}
                WHERE date >= date_sub({first}, {days}) AND date <= {last}
            ) AS tagged
            WHERE as_of >= {first} AND as_of <= {last} AND date >= date_sub(as_of, {days})
            GROUP BY listing_id, as_of
        ),
        monthly AS (
            SELECT listing_id, greatest(last_day(date), {first}) AS _bucket, count(1) AS _n
            FROM {{review}}
            WHERE date <= {last}
            GROUP BY listing_id, greatest(last_day(date), {first})
        ),
        rev AS (
            SELECT listing_id, as_of, sum(_n) AS _reviews
            FROM (
                SELECT listing_id, _n, _bucket, last_day(add_months({latest}, -_k)) AS as_of
                FROM monthly LATERAL VIEW explode(sequence(0, {months - 1})) ks AS _k
            ) AS credited
            WHERE as_of >= _bucket
            GROUP BY listing_id, as_of
        ),
        base AS (
            SELECT l.listing_id, n.name AS neighbourhood, last_day(add_months({latest}, -ks._k)) AS as_of
            FROM {{listing}} l JOIN {{neighbourhood}} n ON l.neighbourhood_id = n.neighbourhood_id
            LATERAL VIEW explode(sequence(0, {months - 1})) ks AS _k
        ),
        rolled AS (
            SELECT b.as_of, b.neighbourhood, count(1) AS num_listings,
                CAST(coalesce(sum(r._reviews), 0) AS BIGINT) AS total_reviews,
                sum({rate}) AS _rate, sum({price}) AS _price
            FROM base b
            LEFT JOIN cal c ON c.listing_id = b.listing_id AND c.as_of = b.as_of
            LEFT JOIN rev r ON r.listing_id = b.listing_id AND r.as_of = b.as_of
            GROUP BY b.as_of, b.neighbourhood
        )
        SELECT as_of, neighbourhood, num_listings, total_reviews,
            {round_half_away_sql('_rate / num_listings', 4)} AS availability_30_rate,
            {round_half_away_sql('_price / num_listings', 2)} AS avg_calendar_price_30
        FROM rolled
    """
    history = listing.sparkSession.sql(
        statement, calendar=calendar, review=review, listing=listing, neighbourhood=neighbourhood
    )
    # One row per month end and neighbourhood name: a small set, sorted in one partition.
    return history.coalesce(1).sortWithinPartitions(
        F.desc("as_of"), F.desc("num_listings"), F.asc_nulls_last("neighbourhood")
    )
