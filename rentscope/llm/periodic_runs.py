"""Periodic runs in texts: stretches of words that repeat with one period.

A run of period ``q`` makes words that lie ``q`` apart equal. For each period the texts are
probed on a grid, so coarse that a long enough run still covers two neighbouring probes; the
probes of all periods together grow like a harmonic sum. Where both hold, and so do a few words
beside them, the common extension to either side gives the whole run.

Common extensions are read off a sample of the suffixes. The sample is a difference cover: from
any two places, fewer than ``MODULUS`` steps lead to sampled places on both sides. So only sampled
suffixes are sorted, a query compares the few words before, and the smallest neighbouring match
between two ranks, from a table of minima, gives the rest.

Words are runs of anything but ASCII white space. Null and empty texts have no words and no runs;
a run never crosses documents. Repeated rows are searched like any others, ids play no part, and
input columns named like an output column are replaced. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.batches import bound_batches, column_bytes, without

#: Differences of these residues give every residue of the modulus.
MODULUS, COVER = 13, (0, 1, 3, 9)
SAMPLED = np.isin(np.arange(MODULUS), COVER)
#: Steps from two residues until both are sampled.
STEPS = np.array([
    [next(d for d in range(MODULUS) if SAMPLED[(a + d) % MODULUS] and SAMPLED[(b + d) % MODULUS]) for b in range(MODULUS)]
    for a in range(MODULUS)
])

N_WORDS, RUNS, COLLAPSED = "n_words", "runs", "collapsed"


class CommonPrefixes:
    """How many words two suffixes of ``words`` have in common; the last word occurs only once."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.concatenate([words, np.full(MODULUS, -1, words.dtype)])
        places = np.flatnonzero(SAMPLED[np.arange(n) % MODULUS])
        number = np.zeros(n, np.int64)
        number[places] = np.arange(len(places))
        beginnings = np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[places]
        rank, order = _ranked(*beginnings.T)
        ranks, span = [rank], MODULUS
        while len(order) and rank[order[-1]] < len(order) - 1:  # equal so far: as what follows is ordered
            after = places + span
            follows = np.where(after < n, rank[number[np.minimum(after, n - 1)]], -1)
            rank, order = _ranked(rank, follows)
            ranks.append(rank)
            span *= 2
        a, b = places[order[:-1]], places[order[1:]]
        shared = np.zeros(len(a), np.int64)
        for rank in reversed(ranks[:-1]):
            span //= 2
            same = np.where(rank[number[a]] == rank[number[b]], span, 0)
            shared, a, b = shared + same, a + same, b + same
        same = np.ones(len(a), bool)
        for k in range(MODULUS):
            same &= self.words[a + k] == self.words[b + k]
            shared += same
        self.place_rank = ranks[-1][number]
        self.minima = [shared]
        while 2 ** len(self.minima) <= len(shared):
            half = 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = STEPS[a % MODULUS, b % MODULUS]
        length, same = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(MODULUS - 1):
            same &= (k >= steps) | (self.words[a + k] == self.words[b + k])
            length += same & (k < steps)
        met = np.flatnonzero(same)
        left, right = np.sort([self.place_rank[a[met] + steps[met]], self.place_rank[b[met] + steps[met]]], axis=0)
        width = np.frexp(right - left)[1] - 1
        for k in np.unique(width):
            own = width == k
            table = self.minima[k]
            length[met[own]] += np.minimum(table[left[own]], table[right[own] - 2**k])
        return length


def _ranked(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks by several keys, the first one foremost, and the order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank, order


class Texts:
    """Texts as numbers, longest first, each followed by a number of its own."""

    def __init__(self, texts: list[np.ndarray], shortest: int, times: int):
        self.shortest, self.times = shortest, times
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.order = np.argsort(-self.sizes, kind="stable")
        self.order = self.order[: np.count_nonzero(self.sizes >= shortest)]
        top = max((int(texts[i].max()) for i in self.order), default=0)
        ends = [np.array([top + 1 + k], np.int64) for k in range(len(self.order))]
        self.words = np.concatenate([np.zeros(0, np.int64), *chain.from_iterable((texts[i], e) for i, e in zip(self.order, ends))])
        self.ends = np.cumsum(self.sizes[self.order] + 1)

    def probes(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and periods from ``first`` to before ``last`` where a run may lie."""
        places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        sizes = -self.sizes[self.order]
        for period in range(first, last):
            least = max(self.shortest, self.times * period)
            texts = np.searchsorted(sizes, -least, side="right")
            if not texts:
                break
            step, end = (least - period) // 2, self.ends[texts - 1]
            same = self.words[: end - period : step] == self.words[period:end:step]
            found = np.flatnonzero(same[:-1] & same[1:]) * step
            if len(found):
                places.append(found)
                periods.append(np.full(len(found), period))
        place, period = np.concatenate(places), np.concatenate(periods)
        for k in range(1, min((max(self.shortest, self.times * p) - p) // 2 for p in range(1, self.shortest + 1))):
            same = self.words[place + k] == self.words[place + k + period]
            place, period = place[same], period[same]
        return place, period

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probes by ranges of periods in which none is a multiple of another."""
        longest = int(self.sizes.max(initial=0)) // self.times
        first = 1
        while first <= longest:
            yield self.probes(first, min(2 * first, longest + 1))
            first *= 2


def runs_of(texts: list[np.ndarray], shortest: int = 24, times: int = 3) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text that has any, by start and period.

    With fewer than three ``times`` one stretch could be a run of several unlike periods.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    joined = Texts(texts, shortest, times)
    if not len(joined.order):
        return {}
    likely = np.unique(np.searchsorted(joined.ends, np.concatenate([place for place, _ in joined.blocks()]), side="right"))
    if not len(likely):
        return {}
    likely = joined.order[likely]
    joined = Texts([texts[i] for i in likely], shortest, times)
    words = joined.words
    ahead, behind = CommonPrefixes(words), CommonPrefixes(np.concatenate([words[-2::-1], words[-1:]]))
    runs = np.zeros((0, 3), np.int64)  # start, end, period
    inside = np.full(len(words), -1)  # the run that covers a place
    for place, period in joined.blocks():
        if len(runs):  # a multiple of the period of a known run finds that run again
            known = inside[place]
            again = (known >= 0) & (known == inside[place + period]) & (period % runs[known, 2] == 0)
            place, period = place[~again], period[~again]
        if not len(place):
            continue
        end = place + period + ahead(place, place + period)
        start, mirrored = place.copy(), len(words) - 1 - place  # place i - 1 lies at n - 1 - i in the mirrored text
        before = place > 0
        start[before] -= behind(mirrored[before], mirrored[before] - period[before])
        enough = end - start >= np.maximum(shortest, times * period)
        found = np.unique(np.stack([start, end, period], axis=1)[enough], axis=0)
        new = np.ones(len(found), bool)
        new[1:] = np.any(found[1:, :2] != found[:-1, :2], axis=1)
        known = set(map(tuple, runs[:, :2].tolist()))
        found = np.array([r for r in found[new].tolist() if (r[0], r[1]) not in known], np.int64).reshape(-1, 3)
        for k, (a, b, _) in enumerate(found.tolist(), len(runs)):
            inside[a:b] = k
        runs = np.concatenate([runs, found])
    result: dict[int, list[tuple[int, int, int]]] = {}
    owner = np.searchsorted(joined.ends, runs[:, 0], side="right")
    first = joined.ends[owner] - joined.sizes[joined.order[owner]] - 1
    for k, a, b, q in sorted(zip(owner.tolist(), (runs[:, 0] - first).tolist(), (runs[:, 1] - first).tolist(), runs[:, 2].tolist())):
        result.setdefault(int(likely[joined.order[k]]), []).append((a, b - a, q))
    return {i: sorted(found, key=lambda r: (r[0], r[2])) for i, found in result.items()}


def find_runs(docs: DataFrame, text: str = "text", shortest: int = 24, times: int = 3) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    A run has at least ``shortest`` words and ``times`` periods, its smallest period, and goes as
    far as that period does. The collapsed text keeps one period of each run.
    """
    bound_batches(docs.sparkSession)
    rows = without(docs, *({N_WORDS, RUNS, COLLAPSED} - {text}))
    added = T.StructType.fromDDL(f"{N_WORDS} bigint, {RUNS} array<struct<start:bigint,length:bigint,period:bigint>>, {COLLAPSED} string")
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    names = [*rows.columns, *added.names]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(value or b"").split() for value in column_bytes(batch[text])]
            sizes = [len(w) for w in words]
            flat = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            found = runs_of(np.split(flat, np.cumsum(sizes)[:-1]) if sizes else [], shortest, times)
            for i, runs in found.items():
                kept = np.ones(sizes[i], bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words[i] = [words[i][k] for k in np.flatnonzero(kept)]
            listed = [[dict(zip(("start", "length", "period"), r)) for r in found.get(i, ())] for i in range(len(sizes))]
            collapsed = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), pa.array(listed, run_type), collapsed], names)

    return rows.mapInArrow(search, T.StructType([*rows.schema.fields, *added.fields]))


def run_digest(found: DataFrame) -> DataFrame:
    """Per document of ``find_runs``: its strongest run, and hashes of all runs and the collapsed text."""
    stronger = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    best = F.aggregate(F.slice(RUNS, 2, F.greatest(F.size(RUNS), F.lit(1))), F.get(RUNS, F.lit(0)), stronger)
    line = lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size(RUNS).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(RUNS, line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col(COLLAPSED).cast("binary"), 256).alias("collapsed_sha256"),
    )
