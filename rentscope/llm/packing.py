"""Best-fit packing of documents into token sequences by bin completion.

Documents are encoded, closed with an end id and, where longer than a sequence, cut into
full-length pieces and a rest. Only how many pieces have each length decides the packing, and
there are at most as many lengths as a sequence has tokens. So the search runs on that small
histogram: it completes the largest piece left with an undominated filling of one, two or more
pieces (the last by the lengths that pieces reach together), repeats the filling as often as the histogram allows, and goes back to other fillings while the waste so far still
allows fewer sequences than the best packing known. Spark then numbers the pieces of each length
and reads their places off the plan.

Null and empty texts are documents that hold the end id alone; repeated rows are repeated
documents (ties are numbered in any order). An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.batches import bound_batches, numbered
from rentscope.llm.tokens import encoder

Pattern = tuple[int, ...]


class Completions:
    """Undominated fillings around the largest piece, for the lengths still available."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.lengths = np.flatnonzero(counts)
        #: The largest available length up to each size, 0 where there is none.
        self.fitting = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))

    def pair(self, space: int) -> Pattern:
        """The two pieces that fill ``space`` best, larger first."""
        large = self.lengths[: np.searchsorted(self.lengths, space, side="right")][::-1]
        small = np.minimum(self.fitting[space - large], large)
        twice = (small == large) & (self.counts[large] < 2)
        small = np.where(twice, self.fitting[np.maximum(small - 1, 0)], small)
        if not len(large) or not small.any():
            return ()
        best = int(np.argmax(large + small))
        return tuple(int(x) for x in (large[best], small[best]) if x)

    def fullest(self, space: int) -> Pattern:
        """The pieces, however many, that fill ``space`` best; larger ones where there is a choice."""
        reached, steps = 1, []  # bit n: some pieces are n long together
        for length in np.flatnonzero(self.counts[: space + 1])[::-1].tolist():
            left, times = min(int(self.counts[length]), space // length), 1
            while left:
                times = min(times, left)
                steps.append((reached, length, times))
                reached |= reached << length * times & (2 << space) - 1
                left, times = left - times, 2 * times
            if reached >> space:
                break
        total, pieces = reached.bit_length() - 1, []
        for before, length, times in reversed(steps):
            if not before >> total & 1:
                pieces += [length] * times
                total -= length * times
        return tuple(pieces[::-1])

    def around(self, largest: int, capacity: int) -> list[Pattern]:
        """Fillings by falling waste: one with more pieces stays only if it wastes less."""
        self.counts[largest] -= 1
        if not self.counts[largest]:
            self.__init__(self.counts)
        space, kept, least = capacity - largest, [()], capacity - largest
        taken: list[int] = []
        while least and space > 0:
            single = int(self.fitting[space])
            if not single:
                break
            for rest in ((single,), self.pair(space)):
                waste = space - sum(rest)
                if rest and waste < least:
                    kept.append((*taken, *rest))
                    least = waste
            taken.append(single)  # best fit goes on with more and smaller pieces
            self.counts[single] -= 1
            if not self.counts[single]:
                self.__init__(self.counts)
            space -= single
        for length in taken:
            self.counts[length] += 1
        if least:
            rest = self.fullest(capacity - largest)
            if capacity - largest - sum(rest) < least:
                kept.append(rest)
        self.counts[largest] += 1
        return [(largest, *rest) for rest in reversed(kept)]


def plan_sequences(histogram: dict[int, int], capacity: int, steps: int = 1000) -> list[tuple[Pattern, int]]:
    """Patterns of piece lengths and how many sequences follow each.

    The first descent gives the incumbent. The search then goes back to fillings with more
    waste, latest choices first, until no packing can be better or ``steps`` more pieces have
    been completed.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    total = int(counts @ np.arange(capacity + 1))
    bound = -(-total // capacity)
    best: list[tuple[Pattern, int]] | None = None
    fewest, steps_left = None, steps
    path: list[tuple[Pattern, int, int]] = []  # pattern, sequences, waste before it
    open_choices: list[list[Pattern]] = []
    waste = 0
    while True:
        if not counts.any():
            used = sum(n for _, n, _ in path)
            if fewest is None or used < fewest:
                best, fewest = [(p, n) for p, n, _ in path], used
            choices = []
        elif fewest is not None and waste > (fewest - 1) * capacity - total:
            choices = []
        else:
            largest = int(np.flatnonzero(counts)[-1])
            choices = Completions(counts).around(largest, capacity)[::-1]
            steps_left -= fewest is not None
        if fewest is not None and (fewest == bound or steps_left <= 0):
            return best
        open_choices.append(choices)
        while open_choices and not open_choices[-1]:
            open_choices.pop()
            if not path:
                return best
            pattern, times, waste = path.pop()
            np.add.at(counts, list(pattern), times)
        if not open_choices:
            return best
        pattern = open_choices[-1].pop()
        lengths, needed = np.unique(pattern, return_counts=True)
        times = int((counts[lengths] // needed).min())
        path.append((pattern, times, waste))
        counts[lengths] -= needed * times
        waste += times * (capacity - sum(pattern))


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id",
    text: str = "text", with_ids: bool = False, known_pieces: int = 800_000,
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids; ``ids`` are little-endian 32-bit."""
    bound_batches(docs.sparkSession)
    fields = [
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), *([T.StructField("ids", T.BinaryType())] if with_ids else []),
    ]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer, known_pieces)
        for batch in batches:
            row, piece, start, length, check, kept = [], [], [], [], [], []
            for i, value in enumerate(batch["text"].to_pylist()):
                ids = own.encode(value) + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(at // (4 * capacity))
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    check.append(zlib.crc32(part))
                    if with_ids:
                        kept.append(part)
            columns = [
                batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                *(pa.array(x, pa.int64()) for x in (start, length, check)), *([pa.array(kept, pa.binary())] if with_ids else []),
            ]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(cut, T.StructType(fields))


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row. It is read twice, so
    pass a stored table.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    fields = [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    kept, names = pieces.columns, [f.name for f in fields]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sequence, each, offset = plan.value
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            at = np.searchsorted(key, (length << 45) + rank, side="right") - 1
            ahead = rank - (key[at] & ((1 << 45) - 1))
            places = [pa.array(sequence[at] + ahead // each[at]), pa.array(offset[at] + ahead % each[at] * length)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *places], names)

    return numbered(pieces, ["length"], "rank").mapInArrow(place, T.StructType(fields))


def _places(plan: list[tuple[Pattern, int]]) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go: runs of ranks with their first sequence and offset."""
    runs, used, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for length, each in zip(*(x.tolist() for x in np.unique(pattern, return_counts=True))):
            runs.append(((length << 45) + used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 4).T)
