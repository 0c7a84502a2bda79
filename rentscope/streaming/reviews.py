"""Review measures kept current from a stream of review deliveries.

Reviews may arrive late and re-delivered copies may arrive far apart, so none of these
streams uses a watermark: nothing is dropped for being late, and the state holds one
entry per key (listing, listing and month, or review id). Use the RocksDB state store
provider when that state outgrows executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope import schemas
from rentscope.sources.versioned import VersionedTable
from rentscope.streaming.common import replace_with_batch, run_until_caught_up, stream_batch

#: Reviews are stored in buckets of so many consecutive ids.
BUCKET_IDS = 10_000_000
#: A bucket in more folders than this is rewritten into one.
BUCKET_FOLDERS = 8

REVIEW_COUNTS = T.StructType(
    [T.StructField("listing_id", T.LongType()), T.StructField("total_reviews", T.LongType())]
)
DISTINCT_REVIEW_COUNTS = T.StructType(
    [T.StructField("listing_id", T.LongType()), T.StructField("reviews", T.LongType())]
)
MONTHLY_REVIEWS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("reviews", T.LongType()),
    ]
)


def _complete(spark: SparkSession, result: DataFrame, target: str, checkpoint: str, schema) -> DataFrame:
    table = VersionedTable(spark, target)
    run_until_caught_up(result.writeStream.outputMode("complete").foreachBatch(replace_with_batch(table)), checkpoint)
    return table.read(schema)


def review_counts_stream(spark: SparkSession, reviews: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Review rows per listing, copies included, from the review stream."""
    counts = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("total_reviews"))
    return _complete(spark, counts, target, checkpoint, REVIEW_COUNTS)


def distinct_review_counts_stream(
    spark: SparkSession, reviews: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Distinct review ids per listing: each review counts once however often it comes."""
    counts = (
        reviews.select("review_id", "listing_id")
        .dropDuplicates(["review_id"])
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return _complete(spark, counts, target, checkpoint, DISTINCT_REVIEW_COUNTS)


def monthly_reviews_stream(spark: SparkSession, reviews: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Review rows per listing and month; a late review updates its own month."""
    counts = reviews.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    return _complete(spark, counts, target, checkpoint, MONTHLY_REVIEWS)


def review_upsert_stream(
    spark: SparkSession, reviews: DataFrame, target: str, checkpoint: str, bucket_ids: int = BUCKET_IDS
) -> DataFrame:
    """Store each review id once: the first delivery is kept, later copies are not.

    Sources number reviews as they are written, so a delivery mostly falls into the newest buckets
    of ids. A batch is compared with the ids of the buckets it touches and adds a folder to each;
    a bucket with many folders is rewritten into one. A finished batch is not run again, and a
    stream that starts afresh over an existing table repeats and loses nothing.
    """
    table = VersionedTable(spark, target)
    bucket = F.floor(F.col("review_id") / bucket_ids).alias("bucket")

    def merge(batch: DataFrame, batch_id: int) -> None:
        name, before = stream_batch(batch, batch_id), table.current()
        if before.batches.get(name[0], -1) >= batch_id:
            return
        if not before.parts:  # nothing to compare with, so the batch is passed once and needs no cache
            rows = batch.dropDuplicates(["review_id"]).select(*schemas.REVIEW.names)
            table.commit(before, table.write(rows.withColumn("bucket", bucket), "bucket"), name)
            return
        batch = batch.persist()
        try:
            touched = [str(row["bucket"]) for row in batch.select(bucket).distinct().collect()]
            known = table.read(schemas.REVIEW, touched, before).select("review_id")
            new = batch.dropDuplicates(["review_id"]).join(known, "review_id", "left_anti").select(*schemas.REVIEW.names)
            crowded = [b for b in touched if len(before.parts.get(b, ())) >= BUCKET_FOLDERS]
            rows = new.unionByName(table.read(schemas.REVIEW, crowded, before)) if crowded else new
            added = table.write(rows.withColumn("bucket", bucket), "bucket")
            kept = {b: [] if b in crowded else before.parts.get(b, []) for b in added}
            table.commit(before, {b: kept[b] + folders for b, folders in added.items()}, name)
        finally:
            batch.unpersist()

    run_until_caught_up(reviews.writeStream.foreachBatch(merge), checkpoint)
    return table.read(schemas.REVIEW)
