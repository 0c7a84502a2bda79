"""Per-neighbourhood summary of the flat listing snapshot, and checks on its inputs.

Groups are the exact neighbourhood text: case, blanks and accents matter, and rows
without a neighbourhood are left out. Measures skip NULLs (NaN prices count as NULL),
and the five averages and the reviews-per-listing ratio are rounded to one decimal
with ties to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import pseudonym
from rentscope.functions.medians import median_rollup_sql
from rentscope.functions.rounding import round_half_even_sql
from rentscope.schemas import SNAPSHOT_SUMMARY_COLUMNS

# Columns the snapshot summary needs, in the order they are reported.
REQUIRED_SNAPSHOT_COLUMNS = (
    "listing_id",
    "neighbourhood",
    "price",
    "minimum_nights",
    "availability_365",
    "number_of_reviews",
)

# Label given to summary rows without a segment row, or with a NULL label.
UNKNOWN_LABEL = "unknown"

SEGMENT_LABELS = ("tourism_segment", "priority_level")


def missing_snapshot_columns(listings: DataFrame) -> list[str]:
    return [c for c in REQUIRED_SNAPSHOT_COLUMNS if c not in listings.columns]


def require_snapshot_columns(listings: DataFrame) -> None:
    """Refuse to plan the summary when required columns are absent, naming all of them."""
    missing = missing_snapshot_columns(listings)
    if missing:
        raise ValueError(f"listings lacks required columns: {', '.join(missing)}")


def snapshot_input_check(spark: SparkSession, listings: DataFrame) -> DataFrame:
    """One row per required column with whether ``listings`` has it (exact name)."""
    rows = [(i, c, c in listings.columns) for i, c in enumerate(REQUIRED_SNAPSHOT_COLUMNS, 1)]
    return spark.createDataFrame(rows, "position int, column_name string, present boolean")


def neighbourhood_stats(listings: DataFrame) -> DataFrame:
    """Eight summary measures per neighbourhood text, before segment labels.

    Rows are reduced once per neighbourhood and distinct price; the running count over
    those rows gives the exact median and their partial sums give the means, so the
    counts, means and median come from one pass (see :func:`median_rollup_sql`).
    """
    require_snapshot_columns(listings)
    rows = listings.where("neighbourhood IS NOT NULL").selectExpr(
        "neighbourhood",
        "listing_id",
        "CASE WHEN isnan(price) THEN NULL ELSE price END AS price",
        "minimum_nights",
        "availability_365",
        "number_of_reviews",
    )
    partials = [
        ("num_listings", "count(listing_id)"),
        ("_price_total", "sum(price)"),
        ("_price_n", "count(price)"),
        ("_nights_total", "sum(CAST(minimum_nights AS DOUBLE))"),
        ("_nights_n", "count(minimum_nights)"),
        ("_days_total", "sum(CAST(availability_365 AS DOUBLE))"),
        ("_days_n", "count(availability_365)"),
        ("_reviews", "sum(number_of_reviews)"),
    ]
    rolled = median_rollup_sql("{rows}", ["neighbourhood"], "price", partials, "_median")
    ratio = "try_divide(CAST(total_reviews AS DOUBLE), CAST(num_listings AS DOUBLE))"
    statement = f"""
        WITH stats AS (
            SELECT neighbourhood, num_listings,
                try_divide(_price_total, _price_n) AS avg_price,
                CAST(_median AS DOUBLE) AS median_price,
                try_divide(_nights_total, _nights_n) AS avg_minimum_nights,
                try_divide(_days_total, _days_n) AS availability_365_avg,
                CAST(coalesce(_reviews, 0) AS BIGINT) AS total_reviews
            FROM ({rolled}) AS rolled
        )
        SELECT neighbourhood, num_listings,
            {round_half_even_sql('avg_price')} AS avg_price,
            {round_half_even_sql('median_price')} AS median_price,
            {round_half_even_sql('avg_minimum_nights')} AS avg_minimum_nights,
            {round_half_even_sql('availability_365_avg')} AS availability_365_avg,
            total_reviews,
            {round_half_even_sql(ratio)} AS reviews_per_listing
        FROM stats
    """
    return listings.sparkSession.sql(statement, rows=rows)


def attach_segments(stats: DataFrame, segments: DataFrame) -> DataFrame:
    """Left-join segment labels on the exact neighbourhood text.

    Every matching segments row gives one output row; no match or a NULL label gives
    ``unknown``. Extra segments columns pass through unchanged. The segments lookup has
    a fixed size, so Spark broadcasts it under its size threshold.
    """
    joined = stats.join(segments, "neighbourhood", "left")
    labels = [c for c in SEGMENT_LABELS if c in joined.columns]
    return joined.fillna(UNKNOWN_LABEL, subset=labels)


def snapshot_summary(listings: DataFrame, segments: DataFrame) -> DataFrame:
    """The snapshot summary: measures per neighbourhood plus segment labels, by name.

    One row per neighbourhood and matching segment row, a small set, so the rows are
    gathered into one partition and sorted there.
    """
    summary = attach_segments(neighbourhood_stats(listings), segments)
    extra = [c for c in summary.columns if c not in SNAPSHOT_SUMMARY_COLUMNS]
    return (
        summary.select(*SNAPSHOT_SUMMARY_COLUMNS, *extra)
        .repartition(1)
        .sortWithinPartitions(F.asc("neighbourhood"), F.asc("tourism_segment"), F.asc("priority_level"))
    )


def snapshot_distinct_listings(listings: DataFrame) -> DataFrame:
    """Listings with exactly repeated rows removed (NULL equals NULL, NaN equals NaN)."""
    return listings.distinct()


def host_portfolio(listings: DataFrame, salt: str, key_length: int = 12) -> DataFrame:
    """Per pseudonymous host: distinct listings and distinct neighbourhood texts.

    The distinct counts are planned as an expand and a two-level aggregate keyed by
    (host, value), so a host holding a large share of listings is spread over tasks.
    """
    return (
        listings.where(F.col("host_id").isNotNull())
        .select(
            pseudonym(F.col("host_id"), salt, key_length).alias("host_key"),
            "listing_id",
            "neighbourhood",
        )
        .groupBy("host_key")
        .agg(
            F.count_distinct("listing_id").alias("listings"),
            F.count_distinct("neighbourhood").alias("neighbourhoods"),
        )
    )


def segments_lookup_check(listings: DataFrame, segments: DataFrame) -> DataFrame:
    """Problems of the segments lookup, one row per neighbourhood and issue.

    ``duplicate``: a segments name with several rows; ``unmatched``: a segments name
    no listing uses; ``missing``: a listing neighbourhood without a segments row.
    Names compare exactly. Rows of both tables are tagged and counted per name in one
    map-side combined aggregate, and each name's issues follow from its two counts.
    """
    tagged = (
        segments.select("neighbourhood", F.lit(1).alias("_seg"), F.lit(0).alias("_used"))
        .unionByName(listings.select("neighbourhood", F.lit(0).alias("_seg"), F.lit(1).alias("_used")))
        .where(F.col("neighbourhood").isNotNull())
    )
    counted = tagged.groupBy("neighbourhood").agg(
        F.sum("_seg").alias("seg_rows"), F.sum("_used").alias("used_rows")
    )
    issues = F.array(
        F.struct(
            F.lit("duplicate").alias("issue"),
            F.when(F.col("seg_rows") > 1, F.col("seg_rows")).alias("rows"),
        ),
        F.struct(
            F.lit("unmatched").alias("issue"),
            F.when((F.col("seg_rows") > 0) & (F.col("used_rows") == 0), F.col("seg_rows")).alias("rows"),
        ),
        F.struct(
            F.lit("missing").alias("issue"),
            F.when((F.col("used_rows") > 0) & (F.col("seg_rows") == 0), F.col("used_rows")).alias("rows"),
        ),
    )
    return (
        counted.select("neighbourhood", F.inline(issues))
        .where(F.col("rows").isNotNull())
        .select("neighbourhood", "issue", F.col("rows").cast("bigint").alias("rows"))
    )


def _name_key(col):
    return F.lower(F.trim(col))


def neighbourhood_name_variants(listings: DataFrame, neighbourhood: DataFrame) -> DataFrame:
    """Snapshot neighbourhood texts that match a warehouse name only after trimming
    blanks and ignoring case, with the matching name and the number of rows."""
    names = neighbourhood.where(F.col("name").isNotNull()).select("name").distinct()
    texts = (
        listings.where(F.col("neighbourhood").isNotNull())
        .groupBy(F.col("neighbourhood").alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    inexact = texts.join(names, texts["variant"] == names["name"], "left_anti")
    keyed = names.select(_name_key(F.col("name")).alias("_key"), F.col("name").alias("canonical"))
    return (
        inexact.withColumn("_key", _name_key(F.col("variant")))
        .join(keyed, "_key", "inner")
        .groupBy("variant")
        .agg(F.min("canonical").alias("canonical"), F.first("rows").alias("rows"))
    )


def snapshot_warehouse_reconciliation(
    listings: DataFrame, listing: DataFrame, neighbourhood: DataFrame
) -> DataFrame:
    """Per neighbourhood name: snapshot rows versus warehouse listings and the gap.

    Names that no listing uses are reported too, with zeros.
    """
    snap = (
        listings.where(F.col("listing_id").isNotNull() & F.col("neighbourhood").isNotNull())
        .groupBy(F.col("neighbourhood"))
        .agg(F.count(F.lit(1)).alias("snapshot_listings"))
    )
    ware = (
        listing.select("neighbourhood_id")
        .join(neighbourhood.select("neighbourhood_id", "name"), "neighbourhood_id", "inner")
        .where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("neighbourhood"))
        .agg(F.count(F.lit(1)).alias("warehouse_listings"))
    )
    names = neighbourhood.where(F.col("name").isNotNull()).select(F.col("name").alias("neighbourhood")).distinct()
    both = snap.join(names.join(ware, "neighbourhood", "left"), "neighbourhood", "full_outer")
    return both.select(
        "neighbourhood",
        F.coalesce("snapshot_listings", F.lit(0)).cast("bigint").alias("snapshot_listings"),
        F.coalesce("warehouse_listings", F.lit(0)).cast("bigint").alias("warehouse_listings"),
    ).withColumn("difference", F.col("snapshot_listings") - F.col("warehouse_listings"))
