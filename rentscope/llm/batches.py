"""Helpers for Arrow-batched text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.session import shared_root


def column_bytes(column: pa.Array) -> list[bytes | None]:
    """A string or binary column as UTF-8 byte strings, None where it is null."""
    return column.cast(pa.binary()).to_pylist()


def bound_batches(spark: SparkSession) -> None:
    """Hand Python workers at most 1000 rows or 8 MB at a time, as they hold whole texts.

    Smaller settings of the session stay.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= 1000:
        spark.conf.set(rows, "1000")
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns whose names an operator is about to write (case is ignored)."""
    taken = {name.lower() for name in names}
    return df.select([F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken])


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/rentscope-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage and keeps costly steps from running again for each later use, also
    after executors are lost.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with a gapless number from 0 within equal ``keys``; pass a stored table.

    Rows are numbered in buckets, so that a frequent key is spread over many tasks.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = [c for c, kind in df.dtypes if kind != "binary"]
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*plain), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_rows"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    own = Window.partitionBy(*keys, "_bucket").orderBy(*keys)
    return (
        dealt.withColumn("_row", F.row_number().over(own) - 1)
        .join(offsets, [*keys, "_bucket"])
        .select(*df.columns, (F.col("_before") + F.col("_row")).cast("long").alias(name))
    )


def with_packed(df: DataFrame, text: str) -> DataFrame:
    """Compress a text column, so that texts take less room in shuffles; null stays null."""
    names = df.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            values = [
                None if v is None else len(v).to_bytes(4, "little") + codec.compress(v, asbytes=True)
                for v in column_bytes(batch[text])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary()) if c == text else batch[c] for c in names], names)

    fields = [T.StructField(text, T.BinaryType()) if f.name == text else f for f in df.schema.fields]
    return df.mapInArrow(pack, T.StructType(fields))


def unpacked(value: bytes | None) -> bytes | None:
    """The UTF-8 bytes of a text that ``with_packed`` compressed."""
    if value is None:
        return None
    return pa.Codec("zstd").decompress(value[4:], int.from_bytes(value[:4], "little"), asbytes=True)
