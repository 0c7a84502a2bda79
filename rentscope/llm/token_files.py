"""Token-id files: Simple-8b words in segments that decode without a loop over ids.

A file set is a Parquet folder whose rows are segments of consecutive documents. A segment
knows its place in its part, and holds its documents' ids as 64-bit words: a 4-bit selector says how many ids share the other
60 bits, and how wide each is. Ids are packed in blocks, each starting on a word of its own, and
``block_words`` lists where, so a reader can decode blocks side by side or only those it needs.
An id of more than 60 bits is an escape: its word holds its place in the segment's ``escapes``.

Documents are written in ascending order of their id (nulls first, ties by text). Null texts
count as empty, and hold the end id alone. Repeated rows are repeated documents. An empty
table gives an empty file set.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.batches import column_bytes
from rentscope.llm.tokens import encoder

#: Ids in a word and bits for each, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

SEGMENT = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("first", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("lengths", T.ArrayType(T.LongType())),
    T.StructField("n_ids", T.LongType()),
    T.StructField("block_ids", T.IntegerType()),
    T.StructField("block_words", T.ArrayType(T.IntegerType())),
    T.StructField("words", T.BinaryType()),
    T.StructField("escapes", T.BinaryType()),
])
SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("block_ids", pa.int32()), ("block_words", pa.list_(pa.int32())), ("words", pa.binary()),
    ("escapes", pa.binary()),
])


def pack(ids: np.ndarray, block_ids: int = 4096) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and escaped ids of unsigned 64-bit ``ids``."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    large = np.flatnonzero(ids >> np.uint64(60))
    escapes = ids[large]
    ids[large] = np.arange(len(escapes), dtype=np.uint64)
    narrowest = np.ones(n, np.uint8)  # the first selector wide enough for an id
    for width in WIDTHS[1:-1]:
        narrowest += ids >> np.uint64(width) > 0
    narrowest[large] = 15
    blocks, row = -(-n // block_ids), block_ids + 60  # room that fits any selector follows each block
    widest = np.zeros((blocks, row), np.uint8)
    whole = n // block_ids
    widest[:whole, :block_ids] = narrowest[: whole * block_ids].reshape(whole, block_ids)
    widest[whole:, : n - whole * block_ids] = narrowest[whole * block_ids :]
    widest = widest.reshape(-1)
    selector = np.where(widest == 15, 0, 14).astype(np.uint8)
    span = 1
    for s in range(13, 0, -1):  # of ever more ids, the widest decides
        while span < COUNTS[s]:
            step = min(span, COUNTS[s] - span)
            np.maximum(widest[:-step], widest[step:], out=widest[:-step])
            span += step
        np.copyto(selector, s, where=widest <= s)
    steps, starts = COUNTS.astype(np.uint8)[selector].tobytes(), []
    for block in range(blocks):
        at, end = block * row, block * row + min(block_ids, n - block * block_ids)
        while at < end:
            starts.append(at)
            at += steps[at]
    padded_first = np.array(starts, np.int64)
    used = selector[padded_first]
    first = padded_first - padded_first // row * 60
    held = np.minimum(COUNTS[used], np.minimum((first // block_ids + 1) * block_ids, n) - first)
    words = used.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for s in np.unique(used):
        mine = np.flatnonzero(used == s)
        for j in range(COUNTS[s]):
            value = np.where(held[mine] > j, padded[first[mine] + j], np.uint64(0))
            words[mine] |= value << np.uint64(j * WIDTHS[s])
    return words, np.searchsorted(first, np.arange(0, n, block_ids)), escapes


def unpack(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, n_ids: int, block_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    block = np.repeat(np.arange(len(block_words)), np.diff(np.append(block_words, len(words))))
    start = before - before[block_words][block] + block * block_ids
    end = np.minimum((block + 1) * block_ids, n_ids)
    ids = np.zeros(n_ids, np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            inside = mine[start[mine] + j < end[mine]]
            value = (words[inside] >> np.uint64(j * WIDTHS[s])) & mask
            ids[start[inside] + j] = escapes[value.astype(np.int64)] if s == 0 else value
    return ids


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    segment_ids: int = 1 << 16,
    block_ids: int = 4096,
) -> None:
    """Encode ``docs`` in order of ``doc_id`` and write their ids to ``folder``.

    ``tokenizer`` is the text of a tokenizer file. A segment closes once it holds
    ``segment_ids`` ids, so a task keeps one segment in memory.
    """
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    end = np.array([end_id], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        held, keys, lengths, size, first, part = [], [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            words, blocks, escapes = pack(np.concatenate(held), block_ids)
            row = (part, first, keys, lengths, size, block_ids, blocks, words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT_ARROW)], schema=SEGMENT_ARROW)

        for batch in batches:
            texts = own.encode_all(column_bytes(batch["text"]))
            for key, ids, part in zip(batch["doc_id"].to_pylist(), texts, batch["part"].to_pylist()):
                held += (ids, end)
                keys.append(key)
                lengths.append(len(ids) + 1)
                size += len(ids) + 1
                if size >= segment_ids:
                    yield close()
                    held, keys, lengths, size, first = [], [], [], 0, first + size
        if keys:
            yield close()

    ordered.mapInArrow(encode, SEGMENT).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32, and its ids if asked for.

    ``start`` counts the ids of all documents before it.
    """
    fields = [
        T.StructField("doc_id", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("part_place", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.LongType()))] if with_ids else []),
    ]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(
                    np.frombuffer(row["words"], "<u8"), np.array(row["block_words"], np.int64),
                    np.frombuffer(row["escapes"], "<u8"), row["n_ids"], row["block_ids"],
                )
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                stored = memoryview(ids.astype("<u4").tobytes())
                checks = [zlib.crc32(stored[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), row["lengths"])]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(row["first"] + ends - lengths), pa.array(lengths), pa.array(checks, pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array(np.split(ids.astype(np.int64), ends[:-1]), pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    segments = spark.read.schema(SEGMENT).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        segments.groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))
    )
    return (
        segments.mapInArrow(decode, T.StructType(fields))
        .join(parts, "part")
        .select(
            "doc_id", (F.col("part_start") + F.col("part_place")).alias("start"), "n_tokens", "ids_crc32",
            *(["ids"] if with_ids else []),
        )
    )
