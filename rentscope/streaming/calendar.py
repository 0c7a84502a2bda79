"""Calendar measures kept current from a stream of scraped calendar rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources.versioned import VersionedTable
from rentscope.streaming.common import replace_with_batch, run_until_caught_up

CALENDAR_RATES = T.StructType(
    [T.StructField("listing_id", T.LongType()), T.StructField("availability_365_rate", T.DoubleType())]
)


def calendar_rates_stream(spark: SparkSession, calendar: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """All-history availability rate per listing; repeats count each time.

    The state keeps two counters per listing, so its size follows the number of
    listings, not the number of calendar rows.
    """
    rates = calendar.groupBy("listing_id").agg(
        (F.count_if(F.coalesce(F.col("available"), F.lit(False))) / F.count(F.lit(1)))
        .cast("double")
        .alias("availability_365_rate")
    )
    table = VersionedTable(spark, target)
    run_until_caught_up(rates.writeStream.outputMode("complete").foreachBatch(replace_with_batch(table)), checkpoint)
    return table.read(CALENDAR_RATES)
