"""Importance resampling against a plain version, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rentscope.llm import importance

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def plain(docs, target, percent, min_words, max_words, buckets):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for _, text in rows for b in features(text)[1]) for rows in (docs, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((n >= min_words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    allowed = sorted((r for r in rows if r[0]), key=lambda r: (-r[4], r[1] is not None, r[1] or 0))
    ranks = {r[1]: k for k, r in enumerate(allowed[: percent * len(allowed) // 100], 1)}
    return {r[1]: (*r[2:], ranks.get(r[1])) for r in rows}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [a + b for a in ("ka", "LO", "mí", "ru") for b in ("n", "s9", "ra", "")]
    prose = lambda: "-".join(rng.choice(words[: rng.choice([3, 16])]) for _ in range(rng.choice([1, 5, 30, 400])))
    return [*((i * 7 - 50, prose()) for i in range(300)), (None, prose()), (9999, None), (9998, " \n")]


@pytest.mark.parametrize("percent, min_words, max_words, buckets", [(10, 20, 1, 10_000), (37, 0, 3, 7), (100, 5, 2, 50), (0, 20, 1, 50)])
def test_draw_equals_the_plain_version(spark, texts, percent, min_words, max_words, buckets):
    target = [(1, "lo-lo ka"), (2, None), (1, texts[4][1])]
    docs, wanted = (spark.createDataFrame(rows, "doc_id long, text string").repartition(3) for rows in (texts, target))
    found = importance.resample(docs, wanted, percent, min_words, max_words=max_words, buckets=buckets)
    assert tuple(found.columns) == COLUMNS
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain(texts, target, percent, min_words, max_words, buckets)


def test_tied_scores_are_parted_by_id(spark):
    rows = spark.createDataFrame([(-5, i) for i in range(100)] + [(-9, 500)] + [(3, i) for i in range(50)], "value long, doc_id long")
    value = rows["value"]
    assert importance._bisect(rows, value, 1, -9, 3) == (-9, 0)
    assert importance._bisect(rows, value, 40, -9, 3) == (-5, 1)
    tied = rows.where("value = -5")
    assert importance._bisect(tied, tied["doc_id"], 39, -(1 << 63), 1 << 62) == (38, 38)


def test_repeated_rows_and_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts * 2, "doc_id long, text string")
    found = importance.resample(docs, docs, percent=30, min_words=20)
    ranks = sorted(r["rank"] for r in found.collect() if r["rank"])
    allowed = found.where("n_features >= 20").count()
    assert found.count() == 2 * len(texts) and ranks == list(range(1, len(ranks) + 1))
    assert allowed * 30 // 100 <= len(ranks) <= allowed * 30 // 100 + 1
    assert importance.resample(docs.where("false"), docs).count() == 0
    assert importance.resample(docs, docs.where("false")).count() == 2 * len(texts)
