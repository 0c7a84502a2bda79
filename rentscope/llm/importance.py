"""Target-distribution importance resampling: draw documents that look like a target text.

Features are runs of words, dealt into hash buckets. How much more often the target uses a bucket
than the corpus does gives its gain, and a document weighs the gains of its features. Random noise
of the Gumbel kind on top of the weights makes the highest scores a draw without replacement, in
which documents come up in proportion to their weights.

Scores are written once. Exact counts over them then close in on the score, and among equal scores
on the id, that part the drawn documents from the rest. Only drawn rows are sorted, by range.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null and
empty texts have no features, a weight of 0, and are drawn only if ``min_words`` is 0. A null id
comes before all others among ties. Rows that repeat an id with the same score are drawn
together, so then the draw may be larger than asked for. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.batches import bound_batches, column_bytes, stored
from rentscope.llm.decontamination import words_of

#: So many thresholds are counted in one pass over the scores.
CUTS = 31
PLACE_BITS = 33  # of monotonically_increasing_id, below those of the partition


def _features(texts: list[bytes | None], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of some texts, how many each text has, and its words."""
    words = [words_of(text) for text in texts]
    runs = words if max_words == 1 else [
        [b" ".join(w[i : i + n]) for n in range(1, max_words + 1) for i in range(len(w) - n + 1)] for w in words
    ]
    coded = pa.array(chain.from_iterable(runs), pa.binary()).dictionary_encode()
    bucket = np.array([zlib.crc32(f) % buckets for f in coded.dictionary.to_pylist()], np.int64)
    return bucket[coded.indices.to_numpy()], np.array([len(r) for r in runs], np.int64), np.array([len(w) for w in words], np.int64)


def bucket_counts(texts: DataFrame, text: str = "text", max_words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket; the result is as long as ``buckets``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_features(column_bytes(batch["text"]), max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    bound_batches(texts.sparkSession)
    rows = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most a row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratio = lambda s, t: (t + 1) * all_corpus / ((s + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def score_documents(
    docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", max_words: int = 1, seed: int = 2024
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features, weight and score."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, sizes, words = _features(column_bytes(batch["text"]), max_words, len(shared.value))
            total = np.concatenate([[0], np.cumsum(shared.value[bucket])])
            ends = np.cumsum(sizes)
            weight = total[ends] - total[ends - sizes]
            marks = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:4] for i in batch["doc_id"].to_pylist())
            noise = [math.floor(-1000 * math.log(-math.log((int.from_bytes(m) + 0.5) / 4294967296))) for m in marks]
            columns = [batch["doc_id"], *map(pa.array, (words, sizes, weight, weight + np.array(noise, np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = [T.StructField("doc_id", docs.schema[doc_id].dataType), *(T.StructField(n, T.LongType()) for n in names[1:])]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(score, T.StructType(fields))


def _bisect(rows: DataFrame, value: Column, wanted: int, low: int, high: int) -> tuple[int, int]:
    """The smallest number at which ``wanted`` rows have a ``value`` of at most that, and how many lie below it.

    ``low`` and ``high`` bound the values.
    """
    below = 0
    while low < high:
        cuts = sorted({low + (high - low) * k // (CUTS + 1) for k in range(1, CUTS + 1)} | {low})
        counts = rows.agg(*(F.count_if(value <= F.lit(cut)) for cut in cuts)).first()
        for cut, count in zip(cuts, counts):
            if count >= wanted:
                high = cut
                break
            low, below = cut + 1, count
    return low, below


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, doc_id: str = "doc_id", text: str = "text",
    max_words: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words.

    Per row of ``docs``: doc_id (a whole number), n_features, weight, score, and its rank in the
    draw, from 1 by falling score, or null. ``target`` has a column named like ``text``.
    """
    gains = bucket_gains(*(bucket_counts(rows, text, max_words, buckets) for rows in (docs, target)))
    rows = docs.withColumn(doc_id, F.col(doc_id).cast("long"))
    scores = stored(score_documents(rows, gains, doc_id, text, max_words, seed), "scores")
    allowed = scores.where(F.col("n_words") >= min_words)
    down, key = -F.col("score"), F.coalesce("doc_id", F.lit(-(1 << 63)))
    n, *ends = allowed.agg(F.count("*"), F.min(down), F.max(down)).first()
    wanted = percent * n // 100
    drawn = F.lit(False)
    if wanted:
        score, above = _bisect(allowed, down, wanted, *ends)
        tied = allowed.where(down == score)
        last, _ = _bisect(tied, key, wanted - above, *tied.agg(F.min(key), F.max(key)).first())
        drawn = (F.col("n_words") >= min_words) & ((down < score) | ((down == score) & (key <= last)))
    columns = ["doc_id", "n_features", "weight", "score"]
    ordered = (
        scores.where(drawn).select(*columns)
        .repartitionByRange(F.desc("score"), F.asc("doc_id")).sortWithinPartitions(F.desc("score"), F.asc("doc_id"))
        .withColumn("place", F.monotonically_increasing_id())
    )
    ordered = stored(ordered, "drawn").withColumn("part", F.shiftright("place", PLACE_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    ranked = ordered.join(F.broadcast(parts), "part").select(*columns, rank.alias("rank"))
    return ranked.unionByName(scores.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
