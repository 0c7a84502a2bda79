"""Benchmark decontamination: find, and cut, benchmark passages in training text.

The benchmark's word windows become a hash set that is broadcast to every task. Tasks slide
the same windows over each document, look their hashes up and confirm hits word by word. A
benchmark too large to broadcast at once is dealt into blocks of bounded size, and the
documents pass through one scan per block, without a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An
item shorter than the window counts as one window of its own length.

Null or empty texts have no words and no hits. Repeated rows are scanned like any others.
Items without words match nothing; items without an id mark words but are not listed. Input
columns named like an output column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.batches import bound_batches, column_bytes, stored, without

WORDS, SPANS, ITEMS = "benchmark_words", "benchmark_spans", "benchmark_items"
RESULT = T.StructType([
    T.StructField(WORDS, T.LongType()),
    T.StructField(SPANS, T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField(ITEMS, T.ArrayType(T.StringType())),
])
RESULT_ARROW = [pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.string())]

#: Lower-cases A-Z and turns every separator byte into a blank.
NORMALISED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FACTOR = 0x5851F42D4C957F2D


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(NORMALISED).split() if text else []


class WindowSet:
    """The windows of some benchmark items, searchable in a document's words."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str | None]]] = {}
        for item, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int32)
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                self.windows.setdefault(length, {}).setdefault(ids[i : i + length].tobytes(), set()).add(item)
        self.hashes = {
            length: np.sort(np.frombuffer(b"".join(found), np.int32).reshape(-1, length).astype(np.uint64) @ powers(length))
            for length, found in self.windows.items()
        }

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Which words a window covers, and the items these windows come from."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words], np.int32)
        hit, items = np.zeros(len(ids), bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for length, found in self.windows.items():
            at = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(ids) >= length else ()
            if not len(at):
                continue
            hashes = np.zeros(len(at), np.uint64)
            for j, power in enumerate(powers(length)):
                hashes += ids[at + j].astype(np.uint64) * power
            known = self.hashes[length]
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in at[known[place] == hashes]:
                if (of := found.get(ids[i : i + length].tobytes())) is not None:
                    hit[i : i + length] = True
                    items |= of
        return hit, items


def powers(length: int) -> np.ndarray:
    return np.array([pow(FACTOR, j + 1, 2**64) for j in range(length)], np.uint64)


def runs(hit: np.ndarray) -> list[list[int]]:
    """Maximal runs of true values as [first, end] pairs."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2).tolist()


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    keep_text: bool = True,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """``docs`` with its word count, covered word runs and matching item ids.

    ``block_bytes`` bounds the benchmark text that is broadcast at once. Of a larger benchmark
    each block has a pass of its own, whose result is written before the next one begins.
    """
    return _passes(docs, benchmark, text, item_id, item_text, window, keep_text, block_bytes)


def _passes(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, keep_text: bool = True, block_bytes: int = 16 << 20, cut: bool = False,
) -> DataFrame:
    """``find_passages``; with ``cut``, the texts come without what was found in them."""
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    items = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    out = without(docs, WORDS, SPANS, ITEMS)
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("id", F.encode("text", "UTF-8").alias("text")).collect()
        held = spark.sparkContext.broadcast([(r["id"], None if r["text"] is None else bytes(r["text"])) for r in rows])
        last = block == blocks - 1
        kept = [f for f in out.schema.fields if f.name not in (WORDS, SPANS, ITEMS)]
        if last and not keep_text:
            kept = [f for f in kept if f.name != text]
        scan = _scanner(held, window, text, [f.name for f in kept], cut and last)
        out = out.mapInArrow(scan, T.StructType([*kept, *RESULT.fields]))
        if not last:
            out = stored(out, "passages")
    return out


def _scanner(held, window: int, text: str, kept: list[str], cut: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowSet(held.value, window)
        for batch in batches:
            n_words, spans, found = [], [], []
            before = zip(batch[SPANS].to_pylist(), batch[ITEMS].to_pylist()) if SPANS in batch.schema.names else None
            texts = column_bytes(batch[text])
            for i, value in enumerate(texts):
                words = words_of(value)
                hit, items = index.scan(words)
                listed = {x for x in items if x is not None}
                if before:
                    old_spans, old_items = next(before)
                    listed |= set(old_items)
                    for first, end in old_spans:
                        hit[first:end] = True
                n_words.append(len(words))
                spans.append(runs(hit))
                found.append(sorted(listed))
                if cut and spans[-1]:
                    texts[i] = _cut(value, spans[-1])
            columns = {c: batch[c] for c in kept}
            if cut:
                columns[text] = pa.array(texts, pa.binary()).cast(pa.string())
            result = [pa.array(x, kind) for x, kind in zip((n_words, spans, found), RESULT_ARROW)]
            yield pa.RecordBatch.from_arrays([*columns.values(), *result], [*kept, *RESULT.names])

    return scan


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every covered run of words cut out of the text.

    A line break takes the place of each cut. Documents of which no word is left are dropped;
    documents without a hit, wordless ones included, stay as they are.
    """
    found = _passes(docs, benchmark, text, cut=True, **options)
    covered = F.aggregate(SPANS, F.lit(0), lambda total, run: total + run[1] - run[0])
    return found.where((covered == 0) | (covered < F.col(WORDS))).drop(*RESULT.names)


def _cut(text: bytes, spans: list[list[int]]) -> bytes:
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return b"\n".join([*kept, text[at:]])
