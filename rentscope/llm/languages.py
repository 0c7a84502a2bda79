"""Language identification in two steps: first the language family, then the language.

Families are found by merging the languages whose letter trigrams are most alike. Linear support
vector machines tell the families apart; within a family, one machine for each pair of languages
votes. All of them read the same hashed trigram frequencies of the whole text.

Training uses a bounded sample of labelled rows (``sample_rows`` in all, shared evenly between
the languages). Null texts and texts without a letter are ``und`` with score 0. Rows with a null
label don't train. With one known language, every text with letters gets it. An empty training
table makes every text ``und``. Repeated rows get the same prediction.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.batches import bound_batches, without

UNKNOWN = "und"
BUCKETS = 4096
#: Lower-case ASCII letters and all bytes of other characters stay; the rest becomes a blank.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def trigram_frequencies(text: str | None) -> np.ndarray | None:
    """Unit-length vector of square-rooted trigram counts, None without any letter."""
    if not text:
        return None
    data = text.lower().encode("utf-8", "replace").translate(LETTERS)
    if data.isspace() or (data.strip(bytes(range(128, 256)) + b" ") == b"" and not any(map(str.isalpha, text))):
        return None
    codes = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    counts = np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=BUCKETS))
    return (counts / np.sqrt(counts @ counts)).astype(np.float32)


def support_vectors(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent."""
    sign = np.where(positive, 1.0, -1.0)
    share = len(sign) / 2 / np.where(positive, max(1, positive.sum()), max(1, (~positive).sum()))
    slack = 1 / (2 * cost * share)
    dual, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    norm = np.einsum("ij,ij->i", x, x) + slack
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            gradient = sign[i] * (x[i] @ weights) - 1 + slack[i] * dual[i]
            new = max(dual[i] - gradient / norm[i], 0.0)
            if new != dual[i]:
                weights += (new - dual[i]) * sign[i] * x[i]
                dual[i] = new
    return weights


@dataclass
class LanguageModel:
    """Machines for families and for pairs of languages, as columns of ``weights``."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        names = sorted(set(languages))
        families = _families(names, [x[languages == name].mean(axis=0, dtype=np.float64) for name in names])
        columns = []
        if len(families) > 1:
            columns += [support_vectors(x, np.isin(languages, family)) for family in families]
        pairs = [pair for family in families for pair in combinations(family, 2)]
        for one, other in pairs:
            mine = np.isin(languages, (one, other))
            columns.append(support_vectors(x[mine], languages[mine] == one))
        return cls(families, pairs, np.array(columns).reshape(-1, BUCKETS).T)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language, and how surely its family and it won (0 to 1)."""
        if not self.families:
            return UNKNOWN, 0.0
        sure = 1 / (1 + np.exp(-3 * (x @ self.weights)))
        several = len(self.families) > 1
        best = int(np.argmax(sure[: len(self.families)])) if several else 0
        score, family = float(sure[best]) if several else 1.0, self.families[best]
        if len(family) == 1:
            return family[0], score
        votes = dict.fromkeys(family, 0.0)
        wins = dict.fromkeys(family, 0)
        for (one, other), p in zip(self.pairs, sure[len(self.families) * several :].tolist()):
            if one in votes:
                votes[one] += p
                votes[other] += 1 - p
                wins[one if p >= 0.5 else other] += 1
        name = max(family, key=lambda language: (wins[language], votes[language]))
        return name, score * votes[name] / (len(family) - 1)


def _families(names: list[str], centres: list[np.ndarray]) -> list[list[str]]:
    """Merge the most similar groups of languages until their number is about the root."""
    groups = [([name], centre / np.linalg.norm(centre)) for name, centre in zip(names, centres)]
    while len(groups) > max(1, round(len(names) ** 0.5)):
        a, b = max(combinations(range(len(groups)), 2), key=lambda ab: groups[ab[0]][1] @ groups[ab[1]][1])
        merged = groups[a][1] * len(groups[a][0]) + groups[b][1] * len(groups[b][0])
        groups[a] = (sorted(groups[a][0] + groups[b][0]), merged / np.linalg.norm(merged))
        del groups[b]
    return [names for names, _ in groups]


def train(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample_rows: int = 3000
) -> LanguageModel:
    """Fit a model on about ``sample_rows`` rows, drawn by a hash of ``key``."""
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(language).count().collect()}
    if not counts:
        return LanguageModel([], [], np.zeros((BUCKETS, 0)))
    scale = 1 << 40
    limits = [F.when(F.col(language) == name, scale * sample_rows // len(counts) // n) for name, n in counts.items()]
    drawn = rows.where(F.pmod(F.xxhash64(key), F.lit(scale)) < F.coalesce(*limits)).select(
        F.col(language).alias("language"), F.col(text).alias("text")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trigram_frequencies(value) for value in batch["text"].to_pylist()]
            vectors = pa.array([None if x is None else zlib.compress(x.tobytes(), 1) for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["language"], vectors], ["language", "vector"])

    rows = drawn.mapInArrow(read, "language string, vector binary").where("vector is not null").collect()
    if not rows:
        return LanguageModel([], [], np.zeros((BUCKETS, 0)))
    sample = sorted((row["language"], bytes(row["vector"])) for row in rows)
    x = np.empty((len(sample), BUCKETS), np.float32)
    for vector, (_, packed) in zip(x, sample):
        vector[:] = np.frombuffer(zlib.decompress(packed), np.float32)
    return LanguageModel.fit(x, np.array([name for name, _ in sample]))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; input columns of these names are replaced."""
    bound_batches(docs.sparkSession)
    rows = without(docs, "lang_pred", "score")
    kept = [f for f in rows.schema.fields if keep_text or f.name != text]
    names = [*(f.name for f in kept), "lang_pred", "score"]
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch[text].to_pylist():
                x = trigram_frequencies(value)
                found.append((UNKNOWN, 0.0) if x is None else held.value.predict(x))
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[:-2]), *columns], names)

    return rows.mapInArrow(
        predict, T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    )
