"""Exact removal of long passages that occur more than once, within or across documents.

Every ``length``-byte string is known by its anchor: the inner string of ``GRAM`` bytes with the
smallest hash. Equal strings have equal anchors, so only texts around equal anchors can repeat:

1. Tasks list the anchors of each document with the stretch of text whose strings they stand for.
   Stretches that occur twice as a whole are repeated throughout.
2. Where different stretches share an anchor, their texts meet in one task. They are cut where any
   two of them part, which leaves a few symbols each, and a suffix array over these symbols gives
   the longest match from every cut, in bytes.
3. An anchor with more than ``CROWD`` different stretches, as at the ends of a passage that many
   documents share, is too much for one task. Spark halves ranges of strings around it instead,
   until all strings of a range are repeated or none is.
4. The documents take their repeated spans out.

Null texts count as empty. Texts shorter than ``length`` stay whole. Repeated rows repeat each
other. Rows are matched by id and text, so repeated or null ids do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.batches import column_bytes, stored, unpacked, with_packed
from rentscope.llm.near_duplicates import INVERSES, POWERS, SLICE, mixed
from rentscope.llm.suffix_order import longest_matches

GRAM = 50
#: So many different stretches around one anchor are compared in one task.
CROWD = 2000
KEY = ["doc_id", "text_hash"]
ANCHORS = "doc_id long, text_hash long, anchor long, stretch long, start long, ahead int, size int"


def anchors_of(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor and stretch hashes, starts, bytes before the anchor, and sizes, slice by slice."""
    step = SLICE - length + 1
    for at in range(0, len(text) - length + 1, step):
        part = np.frombuffer(text, np.uint8, min(SLICE, len(text) - at), at)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * POWERS[: len(part)], out=total[1:])
        grams = mixed((total[GRAM:] - total[:-GRAM]) * INVERSES[: len(part) - GRAM + 1])
        least, span, width = np.arange(len(grams)), 1, length - GRAM + 1
        while span < width:
            step_on = min(span, width - span)
            left, right = least[:-step_on], least[step_on:]
            least = np.where(grams[left] <= grams[right], left, right)
            span += step_on
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        end = np.append(start[1:], len(least)) + length - 1
        whole = mixed((total[end] - total[start]) * INVERSES[start] + (end - start).astype(np.uint64))
        yield grams[least[start]], whole, start + at, least[start] - start, end - start


def repeated_spans(docs: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """Spans of repeated text in ``docs`` (doc_id, text_hash, text): KEY, start, end."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in KEY)))
            for row, text in zip(keys, column_bytes(batch["text"])):
                for anchor, whole, start, ahead, size in anchors_of(text or b"", length):
                    columns = [pa.array([v] * len(start), pa.int64()) for v in row]
                    columns += [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(start)]
                    columns += [pa.array(ahead.astype(np.int32)), pa.array(size.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, [*KEY, "anchor", "stretch", "start", "ahead", "size"])

    same_anchor = Window.partitionBy("anchor").orderBy("stretch")
    everywhere = same_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretch, before = F.col("stretch"), F.lag("stretch").over(same_anchor)
    found = stored(
        docs.select(*KEY, "text").mapInArrow(list_anchors, ANCHORS)
        .withColumns({
            "later": F.coalesce(stretch == before, F.lit(False)),
            "twin": F.coalesce(stretch == before, F.lit(False)) | F.coalesce(stretch == F.lead("stretch").over(same_anchor), F.lit(False)),
            "open": F.min("stretch").over(everywhere) != F.max("stretch").over(everywhere),
        })
        .where("twin or open").drop("stretch"),
        "anchors",
    )
    whole = found.where("twin").select(*KEY, "start", (F.col("start") + F.col("size")).alias("end"))
    open_stretches = found.where("open and not later")
    wanted = open_stretches.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "start", "ahead", "size")).alias("wanted"))

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, text, wanted in zip(*(batch[c].to_pylist() for c in (*KEY, "text", "wanted"))):
                text = unpacked(text)
                texts = [text[w["start"] : w["start"] + w["size"]] for w in wanted]
                columns = [pa.array([v] * len(texts), pa.int64()) for v in (doc_id, text_hash)]
                columns += [pa.array([w[c] for w in wanted], pa.int64()) for c in ("anchor", "start", "ahead")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], [*KEY, "anchor", "start", "ahead", "text"])

    texts = with_packed(docs.select(*KEY, "text"), "text")
    met = F.expr("doc_id <=> wanted_id and text_hash = wanted_hash")
    wanted = wanted.withColumnsRenamed({"doc_id": "wanted_id", "text_hash": "wanted_hash"})
    around = texts.join(wanted, met).select(*KEY, "text", "wanted").mapInArrow(
        read_texts, "doc_id long, text_hash long, anchor long, start long, ahead long, text binary"
    )
    crowded = stored(open_stretches.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded")
    if not crowded.isEmpty():
        around = stored(around, "stretches")
        whole = whole.union(_halved_matches(around.join(crowded, "anchor", "left_semi"), length))
        around = around.join(crowded, "anchor", "left_anti")
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), open_stretches.count() // 10_000)
    partial = around.groupBy(F.pmod("anchor", F.lit(groups))).applyInPandas(
        lambda rows: _matches(rows, length), "doc_id long, text_hash long, start long, end long"
    )
    return whole.union(partial)


def _halved_matches(around: DataFrame, length: int) -> DataFrame:
    """Repeated spans among stretches that share anchors, by halving ranges of strings.

    A string is known by how many bytes it has before the anchor. All strings of a range share a
    core, and lie in one hull. If no other stretch has the core, none of them is repeated; if one
    has the hull, all of them are. Other ranges are halved. So a stretch takes a few rows for each
    place where its repeats end, not one for each string. Of hulls found repeated, one stretch
    each goes on as a witness for those still open.
    """
    room, width = length - GRAM, 64
    size, ahead, low = F.octet_length("text"), F.col("ahead"), F.col("low")
    part = lambda first, end: F.xxhash64(F.substring("text", first.cast("int") + 1, (end - first).cast("int")))
    place = ["anchor", "low"]
    rows = around.select("*", F.explode(F.sequence(F.lit(0), F.lit(room), F.lit(width))).alias("low"), F.lit(False).alias("witness"))
    spans = []
    while width:
        high = F.least(low + (width - 1), F.lit(room))
        held = (low <= ahead) & (high >= ahead + length - size)
        inside = (high <= ahead) & (ahead - low + length <= size)
        tested = stored(rows.where(held).withColumns({
            "core": part(ahead - low, ahead - high + length),
            "hull": F.when(inside, part(ahead - high, ahead - low + length)),
        }), "ranges")
        again = lambda name: tested.where(F.col(name).isNotNull()).groupBy(*place, name).count().where("count > 1").drop("count")
        judged = stored(
            tested.join(again("core"), [*place, "core"], "left_semi")
            .join(again("hull").withColumn("whole", F.lit(True)), [*place, "hull"], "left")
            .withColumn("whole", F.coalesce("whole", "witness")),
            "judged",
        )
        spans.append(judged.where("whole and not witness").select(
            *KEY, (F.col("start") + ahead - high).alias("start"), (F.col("start") + ahead - low + length).alias("end")
        ))
        width //= 2
        halves = lambda found: found.select(
            *around.columns, F.explode(F.array(low, low + width)).alias("low"), "witness"
        ).where(F.col("low") <= room)
        still_open = halves(judged.where("not whole"))
        witnesses = halves(judged.where("whole").dropDuplicates([*place, "hull"]).withColumn("witness", F.lit(True)))
        rows = still_open.union(witnesses.join(still_open.select(*place).distinct(), place, "left_semi").select(still_open.columns))
    return reduce(DataFrame.union, spans)


def _matches(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated spans among stretches of text that share anchors."""
    rows = rows.drop_duplicates([*KEY, "start"]).sort_values("anchor", kind="stable")
    ahead, texts = rows["ahead"].tolist(), rows["text"].tolist()
    symbols: dict[object, int] = {}
    string, weights, starts = [], [], []
    edges = np.flatnonzero(np.diff(rows["anchor"].to_numpy(), prepend=np.nan, append=np.nan) != 0)
    for first, end in zip(edges, edges[1:]):
        group = range(first, end)
        before = _stretches([texts[i][: ahead[i]][::-1] for i in group])
        after = _stretches([texts[i][ahead[i] + GRAM :] for i in group])
        for i, left, right in zip(group, before, after):
            at = 0
            for part in [*((-1, *p) for p in reversed(left)), (0, texts[i][ahead[i] : ahead[i] + GRAM]), *((1, *p) for p in right)]:
                if part[0] <= 0:
                    starts.append((len(string), i, at))
                string.append(symbols.setdefault(part, len(symbols) + 2))
                weights.append(len(part[-1]))
                at += len(part[-1])
            string.append(1)
            weights.append(0)
    best = longest_matches([*string, 0], [*weights, 0], end_symbols=2)
    spans = [(i, at, at + best[place]) for place, i, at in starts if best[place] >= length]
    found = rows.iloc[[i for i, _, _ in spans]]
    begin = found["start"].to_numpy()
    return found[KEY].assign(start=begin + [a for _, a, _ in spans], end=begin + [b for _, _, b in spans])


def _stretches(texts: list[bytes]) -> list[list[tuple[int, bytes]]]:
    """Each text cut wherever another one parts from it, as (place, bytes)."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    common = [_common(texts[a], texts[b]) for a, b in zip(order, order[1:])]
    cuts: list[set[int]] = [set() for _ in texts]
    for ranks, shared in ((order[1:], common), (order[-2::-1], common[::-1])):
        parted: list[int] = []  # rising places where texts on this side have parted
        for i, n in zip(ranks, shared):
            while parted and parted[-1] >= n:
                parted.pop()
            parted.append(n)
            cuts[i].update(parted)
    result = []
    for text, places in zip(texts, cuts):
        edges = sorted({0, len(text), *places})
        result.append([(a, text[a:b]) for a, b in zip(edges, edges[1:])])
    return result


def _common(a: bytes, b: bytes) -> int:
    """Bytes that two texts have in common at their start."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def remove_repeated_text(
    docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, and the bytes that are left.

    More than ``crowd`` different stretches of text around one anchor are spread over many tasks.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(rows, length, crowd).groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.withColumnsRenamed({"doc_id": "span_id", "text_hash": "span_hash"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, n_spans, kept = [], [], []
            texts = [unpacked(value) for value in batch["text"].to_pylist()]
            for value, found in zip(texts, batch["spans"].to_pylist()):
                left, at, runs = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if start > at or not runs:
                        left.append(value[at:start])
                        runs += 1
                    at = max(at, end)
                left.append(value[at:])
                kept.append(b"".join(left))
                n_spans.append(runs)
                removed.append(len(value) - len(kept[-1]))
            columns = [pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        with_packed(rows, "text").join(spans, F.expr("doc_id <=> span_id and text_hash = span_hash"), "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
