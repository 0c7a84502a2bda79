"""Near-duplicate documents by bottom-k sketches, confirmed on whole shingle sets.

A document's shingles are hashed once, and the smallest ``SKETCH`` hashes are its sketch.

1. Documents with equal shingle sets form a class, and one of each class goes on.
2. Inverted lists of the retained hashes bring similar documents together. Two sketches of similar
   documents share at least ``SHARED`` hashes, so each document enters only the lists of its rarest
   ones: common phrases draw no crowds. Lists are split by set size, as similar sets have similar
   sizes.
3. Each list is handed to its hub, the member with the most hashes in common with others. At a hub,
   members are compared by their sketches, and who has no likely partner leaves. Then whole sets decide: members
   meet the hub first, and those it isn't linked to meet all others. Large hubs are dealt into blocks.
4. Links join classes to components, named by their smallest document id.

A similar pair is missed only if its sketches share fewer than ``SHARED`` hashes, which happens to
one of about 10^8 pairs right at the threshold of 0.8, and more rarely above it.

Words are what ASCII white space separates, with A-Z lower-cased. A text with fewer words than a
shingle has is one shingle; null texts and texts without words have none and link with nothing.
Rows that share an id count as linked. Rows without an id are kept and link with nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.batches import bound_batches, column_bytes, stored, unpacked, with_packed
from rentscope.llm.components import components

SKETCH, SHARED = 48, 20
BLANK = re.compile(rb"[ \t-\r]")
IS_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
FACTOR = 0x5851F42D4C957F2D
SLICE = 1 << 18


def _powers(factor: int) -> np.ndarray:
    return np.cumprod(np.full(SLICE, factor % 2**64, np.uint64), dtype=np.uint64)


POWERS, INVERSES = _powers(FACTOR), _powers(pow(FACTOR, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, slice by slice of a long text."""
    found, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > SLICE:
            cut = BLANK.search(text, at + SLICE // 2)
            end = cut.start() + 1 if cut else end
        part = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], IS_WORD[part], [False]]).astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        if len(part) <= SLICE:
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part + np.uint64(1)) * POWERS[: len(part)], out=total[1:])
            found.append(mixed((total[stop] - total[start]) * INVERSES[start]))
        else:  # one word longer than a slice, perhaps with others after it
            pieces = [part[a:b] for a, b in zip(start, stop)]
            found.append(np.array([_long_word(piece) for piece in pieces], np.uint64))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _long_word(word: np.ndarray) -> int:
    if len(word) <= SLICE:
        total = np.sum((word + np.uint64(1)) * POWERS[: len(word)], dtype=np.uint64)
        return int(mixed(np.array([total * INVERSES[0]]))[0])
    halves = [_long_word(word[i : i + SLICE]) for i in range(0, len(word), SLICE)]
    return int(mixed(np.array([sum(h * pow(FACTOR, i + 7, 2**64) for i, h in enumerate(halves)) % 2**64], np.uint64))[0])


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words."""
    hashes = word_hashes(text.lower()) if text else np.zeros(0, np.uint64)
    size = min(words, len(hashes))
    if not size:
        return hashes
    joined = np.full(len(hashes) - size + 1, size, np.uint64)
    for j in range(size):
        joined = mixed(joined * np.uint64(FACTOR) + hashes[j : len(hashes) - size + 1 + j])
    return np.unique(joined)


def similar_pairs(sets: list[np.ndarray], asked: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each asked set, which sets have a Jaccard similarity of ``percent`` or more with it."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    short = np.minimum(sizes, SKETCH)
    sketch_starts = np.cumsum(short) - short
    sketches = codes[np.repeat(starts - sketch_starts, short) + np.arange(short.sum())]
    mark = np.zeros(codes.max() + 1, bool)
    for x in asked:
        own = codes[starts[x] : ends[x]]
        mark[own[:SKETCH]] = True
        overlap = np.add.reduceat(mark[sketches], sketch_starts, dtype=np.int64)
        larger = np.maximum(sizes, sizes[x])
        likely = (overlap >= np.minimum(SHARED, -(-larger * percent // 100))) & (np.minimum(sizes, sizes[x]) * 100 >= percent * larger)
        mark[own] = True
        likely = np.flatnonzero(likely)
        if len(likely) > len(sets) // 4:
            both = np.add.reduceat(mark[codes], starts, dtype=np.int64)[likely]
        else:
            both = np.array([np.count_nonzero(mark[codes[starts[y] : ends[y]]]) for y in likely], np.int64)
        mark[own] = False
        yield x, likely[both * 100 >= percent * (sizes[likely] + sizes[x] - both)]


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, block_rows: int = 2000
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and whether it is the one kept."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(value, words) for value in column_bytes(batch["text"])]
            sums = [[int(mixed(s ^ np.uint64(salt)).sum(dtype=np.uint64)) for s in sets] for salt in (1, 2)]
            columns = [
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in sums),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([s[:SKETCH].astype("<u2").tobytes() for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "short"])

    signed = stored(
        rows.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, short binary"), "sketches"
    )
    equal = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*equal)
        .agg(F.min(F.struct("doc_id", "sketch", "short")).alias("one"))
        .select(*equal, F.col("one.doc_id").alias("class"), "one.sketch", "one.short"),
        "classes",
    )
    members = stored(_hub_members(classes, percent), "hubs")
    members = stored(_with_partner(members, classes, percent, block_rows), "hubs")
    links = _links(members, rows, words, percent, block_rows)
    same_id = signed.where("n_shingles > 0").join(classes.select(*equal, "class"), equal).select("class", "doc_id")
    repeated = same_id.groupBy("doc_id").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b").select("a", "b")
    named = components(links.union(repeated))
    return (
        signed.drop("sketch", "short")
        .join(classes.select(*equal, "class"), equal, "left")
        .join(named.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )


def _hub_members(classes: DataFrame, percent: int) -> DataFrame:
    """The classes that meet at each hub: hub, member."""
    # similar sets lie in the same or in neighbouring steps of size
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / -math.log(percent / 100) + 1e-9).cast("int")
    values = classes.select("class", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    retained = F.least("n_shingles", F.lit(SKETCH))
    needed = F.when(F.col("n_shingles") * 100 <= SKETCH * percent, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(SHARED)
    listed = (
        values.join(shared, "value")
        .groupBy("class", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("common"))
        .withColumn("known", F.size("common"))
        # hashes that no other document holds are the rarest; they fill the first places
        .withColumn("taken", (F.col("known") - needed + 1).cast("int"))
        .where("taken > 0")
        .select("class", "known", step.alias("step"), F.explode(F.slice("common", F.lit(1), F.col("taken"))).alias("item"))
        .select("class", "known", F.explode(F.array("step", F.col("step") + 1)).alias("step"), F.col("item.value").alias("value"))
    )
    hubs = listed.groupBy("value", "step").agg(
        F.max(F.struct("known", (-F.col("class")).alias("class"))).alias("hub"), F.count("*").alias("n")
    )
    met = listed.join(hubs.where("n > 1").select("value", "step", (-F.col("hub.class")).alias("hub")), ["value", "step"])
    return met.select("hub", F.col("class").alias("member")).distinct()


def _with_partner(members: DataFrame, classes: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """``members`` without those whose sketch overlaps too little with all others at their hub.

    Only the last 16 bits of each hash travel to the hubs. Hashes of one sketch that end alike
    count as shared, so nobody loses a partner by it. Hubs with more than ``block_rows`` members
    keep them all.
    """
    sizes = members.groupBy("hub").agg(F.count("*").alias("n"))
    sized = members.join(sizes, "hub")
    tasks = max(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), members.count() // 20_000)

    def likely(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hub", kind="stable")
        sketches, sizes = [set(np.frombuffer(s, "<u2").tolist()) for s in rows["short"]], rows["n_shingles"].tolist()
        alike = [len(s) // 2 - len(ends) for s, ends in zip(rows["short"], sketches)]
        found = np.zeros(len(rows), bool)
        edges = np.flatnonzero(np.diff(rows["hub"].to_numpy(), prepend=np.nan, append=np.nan) != 0).tolist()
        for first, end in zip(edges, edges[1:]):
            for x in range(first, end):
                for y in range(first, end) if not found[x] else ():
                    larger, smaller = max(sizes[x], sizes[y]), min(sizes[x], sizes[y])
                    if x != y and smaller * 100 >= percent * larger:
                        if len(sketches[x] & sketches[y]) + alike[x] >= min(SHARED, -(-larger * percent // 100)):
                            found[x] = found[y] = True
                            break
        return rows.loc[found, ["hub", "member"]]

    sketches = classes.select(F.col("class").alias("member"), "n_shingles", "short")
    small = sized.where(F.col("n") <= block_rows).drop("n").join(sketches, "member")
    return (
        small.groupBy(F.pmod(F.xxhash64("hub"), F.lit(tasks))).applyInPandas(likely, "hub long, member long")
        .union(sized.where(F.col("n") > block_rows).select("hub", "member"))
    )


def _links(members: DataFrame, rows: DataFrame, words: int, percent: int, block_rows: int) -> DataFrame:
    """Links (a, b) that connect every pair of similar members of a hub."""
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    dealt = members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
    hub_copies = dealt.where("hub = member").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    dealt = dealt.where("hub != member").unionByName(hub_copies)
    packed = with_packed(rows.where(F.col("text").rlike(r"[^ \t-\r]")).withColumnRenamed("doc_id", "member"), "text")
    texts = stored(packed.join(members.select("member").distinct(), "member"), "texts")

    def at_hub(group: pd.DataFrame) -> pd.DataFrame:
        ids, sets = _sets(group, words)
        hub = np.flatnonzero(ids == group["hub"].iloc[0])
        links, linked = [], np.zeros(len(ids), bool)
        for x, found in similar_pairs(sets, hub, percent):
            links += [(ids[x], ids[y], False) for y in found if y != x]
            linked[found] = True
        rest = np.flatnonzero(~linked)
        if group["blocks"].iloc[0] > 1:
            links += [(group["hub"].iloc[0], ids[x], True) for x in rest]
        else:
            links += [(*link, False) for link in _forest(ids, sets, rest, percent)]
        return pd.DataFrame(links, columns=["a", "b", "open"])

    def among_others(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("asked", ascending=False).drop_duplicates("member")
        ids, sets = _sets(group, words)
        return pd.DataFrame(_forest(ids, sets, np.flatnonzero(group["asked"]), percent), columns=["a", "b"])

    first = stored(
        dealt.join(texts, "member").groupBy("hub", "block").applyInPandas(at_hub, "a long, b long, open boolean"), "links"
    )
    # Members of a large hub that it isn't linked to still have to meet those of every block.
    near, open_members = first.where("not open").select("a", "b"), first.where("open").toDF("hub", "member", "open").drop("open")
    if open_members.isEmpty():
        return near
    large = dealt.where("blocks > 1")
    asked = open_members.join(blocks, "hub").withColumn("asked_block", F.pmod(F.xxhash64("member", F.lit(1)), "blocks"))
    halls = asked.select("hub", "asked_block").distinct()
    meeting = (
        large.select("hub", "member", "block").join(halls, "hub").withColumn("asked", F.lit(False))
        .unionByName(
            asked.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select("hub", "member", "block", "asked_block", F.lit(True).alias("asked"))
        )
    )
    second = meeting.join(texts, "member").groupBy("hub", "block", "asked_block").applyInPandas(among_others, "a long, b long")
    return near.union(second)


def _sets(group: pd.DataFrame, words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    return group["member"].to_numpy(), [shingle_set(unpacked(t), words) for t in group["text"]]


def _forest(ids: np.ndarray, sets: list[np.ndarray], asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough links to connect whatever the asked sets are similar to."""
    tree, links = list(range(len(ids))), []

    def root(x: int) -> int:
        while tree[x] != x:
            tree[x] = x = tree[tree[x]]
        return x

    for x, found in similar_pairs(sets, asked, percent) if len(asked) else ():
        for y in found.tolist():
            if (a := root(x)) != (b := root(y)):
                tree[a] = b
                links.append((ids[x], ids[y]))
    return links


def remove_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id."""
    found = near_duplicates(docs, doc_id, text, **options)
    ids = stored(found.where("kept and doc_id is not null").select("doc_id").distinct(), "kept")
    ids = ids.withColumnRenamed("doc_id", "_kept_id")
    own = docs.join(ids, F.col(doc_id).cast("long") == F.col("_kept_id"))
    one = F.row_number().over(Window.partitionBy("_kept_id").orderBy("_kept_id"))
    return own.withColumn("_copy", one).where("_copy = 1").drop("_copy", "_kept_id").unionByName(docs.where(F.col(doc_id).isNull()))
