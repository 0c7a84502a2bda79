"""Byte-balanced sharding of indivisible groups by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard. Differencing starts with one
partial partition for each group and keeps combining the two with the largest spread, the
heaviest part of one with the lightest of the other. A combined partition is again a partial
partition, so tasks first difference their own groups, and the few sums that each task ends with
are differenced in the same way, level by level, until one partition is left.

A document weighs its UTF-8 bytes plus a fixed overhead. Null texts have no bytes and form one
group. Repeated rows are documents of their own. With fewer groups than shards, some shards stay
empty. A group heavier than a shard's share gets a shard whose weight exceeds the others'.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.batches import numbered, stored


def difference(partitions: np.ndarray) -> np.ndarray:
    """For each part of each partial partition (a row of weights), its part in the whole.

    Returns an array like ``partitions`` with part numbers: row i's weight j goes to part
    ``result[i, j]``, and no two weights of a row go to the same part.
    """
    n, k = partitions.shape
    order = np.argsort(-partitions, axis=1, kind="stable")
    weights = list(np.take_along_axis(partitions, order, axis=1))
    heap = [(int(w[-1] - w[0]), i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    joined = []  # left, right, and which part of the left one each new part holds
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = weights[a] + weights[b][::-1]
        by_weight = np.argsort(-total, kind="stable")
        weights[a] = weights[b] = None
        total = total[by_weight]
        joined.append((a, b, by_weight))
        heapq.heappush(heap, (int(total[-1] - total[0]), len(weights)))
        weights.append(total)
    places = {n + len(joined) - 1: np.arange(k)}
    for i in range(len(joined) - 1, -1, -1):
        a, b, by_weight = joined[i]
        own = places.pop(n + i)
        left = places[a] = np.empty(k, np.int64)
        left[by_weight] = own
        places[b] = left[::-1]
    result = np.empty((n, k), np.int64)
    for i in range(n):
        result[i, order[i]] = places[i]
    return result


def balance(groups: DataFrame, shards: int, task_groups: int = 50_000, fan_in: int = 1000) -> DataFrame:
    """``groups`` (key, weight) with a ``shard`` from 0 for each key; pass a stored table.

    ``task_groups`` groups meet in a task at first, then ``fan_in`` partial partitions.
    """
    units = max(1, -(-groups.count() // task_groups))

    def first(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["weight", "key"], ignore_index=True)
        alone = np.zeros((len(rows), shards), np.int64)
        alone[:, 0] = rows["weight"]
        return rows.assign(shard=difference(alone)[:, 0].astype(np.int32))

    def again(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["unit", "shard"], ignore_index=True)
        ids, row = np.unique(rows["unit"], return_inverse=True)
        sums = np.zeros((len(ids), shards), np.int64)
        sums[row, rows["shard"]] = rows["weight"]
        return rows[["unit", "shard"]].assign(
            next_unit=rows["unit"] // fan_in, next_shard=difference(sums)[row, rows["shard"]].astype(np.int32)
        )

    key_type = groups.schema["key"].dataType.simpleString()
    placed = stored(
        groups.select("key", "weight", F.pmod(F.xxhash64("key"), F.lit(units)).alias("unit"))
        .groupBy("unit")
        .applyInPandas(first, f"key {key_type}, weight long, unit long, shard int"),
        "balanced",
    )
    while units > 1:
        sums = placed.groupBy("unit", "shard").agg(F.sum("weight").alias("weight"))
        moves = sums.groupBy(F.expr(f"unit div {fan_in}")).applyInPandas(
            again, "unit long, shard int, next_unit long, next_shard int"
        )
        placed = stored(
            placed.join(moves, ["unit", "shard"]).select(
                "key", "weight", F.col("next_unit").alias("unit"), F.col("next_shard").alias("shard")
            ),
            "balanced",
        )
        units = -(-units // fan_in)
    return placed.select("key", "shard")


def shard_documents(
    docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text", overhead: int = 16
) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, and its gapless slot in the shard."""
    content = F.encode(F.col(text).cast("string"), "UTF-8")
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.coalesce(F.octet_length(content), F.lit(0)) + overhead).cast("long").alias("size"),
            F.coalesce(F.crc32(content), F.lit(0)).alias("text_crc32"),
            F.coalesce(F.md5(content), F.lit("")).alias("key"),
        ),
        "sizes",
    )
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("weight")), "groups")
    placed = stored(rows.join(balance(groups, shards), "key").drop("key"), "shards")
    return numbered(placed, ["shard"], "slot")
