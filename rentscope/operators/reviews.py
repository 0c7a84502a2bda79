"""Review measures. Reviews are the largest table and one listing holds about a tenth
of them, so every measure aggregates per listing (map-side combined) before any join:
the hot listing collapses to a handful of rows before a shuffle sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def review_counts(review: DataFrame) -> DataFrame:
    """Review rows per listing; re-delivered copies count again."""
    return review.groupBy("listing_id").agg(F.count(F.lit(1)).alias("total_reviews"))


def review_dedup(review: DataFrame) -> DataFrame:
    """One row per review id; copies are identical, so any copy serves.

    Because a re-delivered review repeats its whole row, removing repeated rows leaves
    one row per id. That is a hash aggregate on the row, combined map-side before the
    shuffle; keeping the first copy per id instead would make Spark sort the whole
    table on both sides of the shuffle, since text columns cannot sit in a hash
    aggregate's buffer.
    """
    return review.distinct()


def monthly_reviews(review: DataFrame, listing: DataFrame, neighbourhood: DataFrame) -> DataFrame:
    """Reviews per neighbourhood name and month (first day of the review's month).

    Reviews are counted per listing and month first, then attached to the listing's
    neighbourhood; rows of unknown listings or neighbourhoods are dropped.
    """
    per_listing = review.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    names = listing.select("listing_id", "neighbourhood_id").join(
        neighbourhood.select("neighbourhood_id", F.col("name").alias("neighbourhood")),
        "neighbourhood_id",
        "inner",
    )
    return (
        per_listing.join(names, "listing_id", "inner")
        .groupBy("neighbourhood", "month")
        .agg(F.sum("reviews").cast("bigint").alias("reviews"))
    )


def neighbourhood_review_terms(
    review: DataFrame, listing: DataFrame, neighbourhood: DataFrame, terms: int = 10
) -> DataFrame:
    """The words that set each neighbourhood's reviews apart, by log-likelihood ratio.

    Counts reviews with a word, not its uses. Every review also counts under an empty word, so the
    numbers of reviews come from the same aggregate, and only counts go on from there. Markup is
    no text, and case is ignored. Reviews without a known neighbourhood or any word are left out.
    """
    named = listing.join(neighbourhood.where("name is not null"), "neighbourhood_id")
    text = F.lower(F.regexp_replace("comments", "<[^>]*>", " "))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    # A string takes less room in a shuffle than an array. Without words it is null, and makes no rows below.
    line = F.nullif(F.array_join(words, " "), F.lit(""))
    reviews = (
        review.select("review_id", "listing_id", line.alias("words"))
        .distinct()  # copies of a review are equal
        .join(named.select("listing_id", F.col("name").alias("neighbourhood")), "listing_id")
    )
    counts = (
        reviews.select("neighbourhood", F.explode(F.concat(F.split("words", " "), F.array(F.lit("")))).alias("word"))
        .groupBy("neighbourhood", "word").agg(F.count("*").alias("both"))
    )
    # No word is in more reviews than the empty one. A filter on it would be pushed down and count all words again.
    own = counts.groupBy("neighbourhood").agg(F.max("both").alias("own"))
    own = own.withColumn("total", F.sum("own").over(Window.partitionBy()))  # a row for each neighbourhood
    cells = [
        ("both", "own", "having"), ("own - both", "own", "total - having"),
        ("having - both", "total - own", "having"), ("total - own - having + both", "total - own", "total - having"),
    ]
    # an empty cell adds nothing
    part = "if({0} = 0, 0D, ({0}) * ln(({0}) / (cast({1} as double) * ({2}) / total)))"
    score = F.expr("2 * (" + " + ".join(part.format(o, row, column) for o, row, column in cells) + ")")
    best = Window.partitionBy("neighbourhood").orderBy(F.desc("score"), "word")
    return (
        counts.withColumn("having", F.sum("both").over(Window.partitionBy("word"))).join(own, "neighbourhood")
        # The empty word is as frequent everywhere, so it doesn't pass.
        .where("cast(both as decimal(19,0)) * total > cast(having as decimal(19,0)) * own")
        .withColumn("score", score)
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= terms)
        .select("neighbourhood", "position", "word", F.col("both").alias("reviews"), "score")
    )
