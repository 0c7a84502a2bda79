"""Exact top-k inner products by a three-phase uniform threshold.

A vector's dimensions are dealt into lists, each of which scores a part of the inner product.

1. Every block of vectors takes the best entries of each list, completes their scores, and
   passes on the best. The k-th best of all blocks is a cutoff that the true k-th score reaches.
2. The cutoff goes to all blocks. A vector whose parts all stay below cutoff / lists can't reach
   it, so only the other entries are collected.
3. Their scores are completed, and the k best that reach the cutoff are ranked.

Queries and vectors meet as blocks of bounded size; no task holds either table. Every pair of blocks
has a task of its own, since hashing so few keys would give some tasks several pairs and others none.
Queries are packed in smaller pieces, each of which goes to all blocks of vectors. Vectors that are
null or hold null or non-finite components take no part; a shorter vector counts as filled up with
zeros. Of repeated ids the smallest vector stands for all. Ties go to the smaller id. Scores are
exact while they stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.batches import stored

LISTS = 4
#: Queries that one task packs and sends to all blocks of vectors.
PIECE_ROWS = 1024
NAMES = ["query_id", "vec_id", "score"]
SCORES = ", ".join(f"{name} long" for name in NAMES)


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
    scale: float = 64.0, block_rows: int = 32_768,
) -> DataFrame:
    """For each query row, its ``k`` best others: query_id, rank, vec_id, score.

    Components count as floor(scale * x). ``is_query`` is a condition on ``vec_id``.
    """
    spark = vectors.sparkSession
    usable = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    rows = stored(
        vectors.where(usable & F.col(vec_id).isNotNull())
        .groupBy(F.col(vec_id).cast("long").alias("id"), is_query.alias("query"))
        .agg(F.min(F.col(vector).cast("array<double>")).alias("v")),
        "vectors",
    )
    sizes = rows.agg(F.count("*"), F.count_if("query")).first()
    across = max(1, -(-sizes[1] // block_rows))
    down = max(-(-sizes[0] // block_rows), -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // across))
    pieces = max(across, -(-sizes[1] // PIECE_ROWS))

    def blocks(part: DataFrame, n: int) -> DataFrame:
        dealt = part.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).repartitionById(n, "block")
        schema = "block int, ids binary, matrix binary, width int, cutoffs binary"
        return dealt.groupBy("block").applyInPandas(_packer(scale), schema)

    every = stored(blocks(rows.select("id", "v", F.lit(None).cast("long").alias("cutoff")), down), "blocks")
    every = every.withColumn("pair", F.explode(F.sequence("block", F.col("block") + (across - 1) * down, F.lit(down))))
    queries = rows.where("query").select("id", "v")

    def met(asked: DataFrame, gather: bool) -> DataFrame:
        """Score every block of vectors with the queries of each group of pieces."""
        start = F.col("block") % across * down
        asked = blocks(asked, pieces).withColumn("pair", F.explode(F.sequence(start, start + down - 1)))
        sides = [side.repartitionById(across * down, "pair").groupBy("pair") for side in (every, asked)]
        return sides[0].cogroup(sides[1]).applyInArrow(_scorer(k, gather), SCORES)

    highest = Window.partitionBy("query_id").orderBy(F.desc("score"))  # a cutoff needs no ids, so none are shuffled
    cutoffs = (
        met(queries.withColumn("cutoff", F.lit(None).cast("long")), gather=True)
        .withColumn("rank", F.row_number().over(highest))
        .where(F.col("rank") == k)
        .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met(queries.join(cutoffs, "id", "left"), gather=False)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _packer(scale: float):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        width = max(1, *map(len, rows["v"]))
        matrix = np.zeros((len(rows), width))
        for i, v in enumerate(rows["v"]):
            matrix[i, : len(v)] = np.floor(scale * np.asarray(v))
        cutoffs = rows["cutoff"].astype("float64").fillna(-np.inf).to_numpy()
        one = [[rows["block"].iloc[0], rows["id"].to_numpy(np.int64).tobytes(), matrix.tobytes(), width, cutoffs.tobytes()]]
        return pd.DataFrame(one, columns=["block", "ids", "matrix", "width", "cutoffs"])

    return pack


def _stacked(blocks: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors filled up to ``width``, and cutoffs of all ``blocks``."""
    rows = blocks.to_pylist()
    matrices = [np.frombuffer(r["matrix"]).reshape(-1, r["width"]) for r in rows]
    return (
        np.concatenate([np.frombuffer(r["ids"], np.int64) for r in rows]),
        np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]),
        np.concatenate([np.frombuffer(r["cutoffs"]) for r in rows]),
    )


def _scorer(k: int, gather: bool):
    """Score a block of vectors with pieces of queries: the first phase if ``gather``, else the second and third."""

    def best(block: pa.Table, pieces: pa.Table) -> Iterator[pa.RecordBatch]:
        width = max(pc.max(side["width"]).as_py() for side in (block, pieces))
        (ids, vectors, _), (asked, queries, cutoffs) = (_stacked(side, width) for side in (block, pieces))
        if np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * width < 2**24:
            vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
        edges = np.linspace(0, width, LISTS + 1).astype(int)
        for at in range(0, len(asked), 256):
            some = queries[at : at + 256]
            lists = np.stack([some[:, a:b] @ vectors[:, a:b].T for a, b in zip(edges, edges[1:])])
            if gather:
                n = min(k + 1, len(ids))  # one more: the query itself may be among them
                chosen = np.zeros(lists.shape[1:], bool)
                for part in lists:
                    np.put_along_axis(chosen, np.argpartition(part, len(ids) - n, axis=1)[:, len(ids) - n :], True, axis=1)
            else:
                chosen = (lists * LISTS >= cutoffs[at : at + 256, None]).any(axis=0)
            chosen &= ids != asked[at : at + 256, None]
            q, v = np.nonzero(chosen)
            total = lists[:, q, v].sum(axis=0, dtype=np.float64)
            reached = total >= cutoffs[at + q]
            q, v, total = q[reached], v[reached], total[reached]
            order = np.lexsort((v, -total, q))
            q, v, total = q[order], v[order], total[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k
            columns = (asked[at + q[first]], ids[v[first]], total[first].astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], NAMES)

    def score(block: pa.Table, pieces: pa.Table) -> pa.Table:
        found = best(block, pieces) if len(block) and len(pieces) else ()
        return pa.Table.from_batches(found, pa.schema([(name, pa.int64()) for name in NAMES]))

    return score
