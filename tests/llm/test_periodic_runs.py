"""Periodic runs against a search of every stretch, on words made up for the tests."""

import random
import re

import numpy as np
import pytest

from rentscope.llm.periodic_runs import CommonPrefixes, find_runs, run_digest, runs_of


def every_run(words, shortest=24, times=3):
    """Runs by comparing all words for each period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, times * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def odd_texts(seed):
    """Random words with repeated stretches, some side by side or inside each other."""
    rng = random.Random(seed)
    texts = [[], [1], [2] * 23, [2] * 24, [3] * 700, [1, 2] * 40 + [3] + [1, 2] * 40]
    for _ in range(60):
        text = []
        while len(text) < rng.choice([20, 60, 300]):
            unit = [rng.randrange(rng.choice([2, 9, 400])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 30]))]
            text += unit * rng.choice([1, 1, 3, 5, 20]) + unit[: rng.randrange(len(unit) + 1)]
        texts.append(text)
    return texts


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_a_search_of_every_stretch(seed):
    texts = odd_texts(seed)
    want = {i: runs for i, t in enumerate(texts) if (runs := every_run(t))}
    assert runs_of([np.array(t, np.int64) for t in texts]) == want


def test_common_prefixes_equal_a_word_by_word_comparison():
    rng = np.random.default_rng(1)
    for size, kinds in ((1, 1), (9, 1), (40, 2), (300, 1), (400, 3)):
        words = np.append(rng.integers(0, kinds, size), kinds)
        shared = CommonPrefixes(words)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(size + 1), np.arange(size + 1)))
        a, b = a[a != b], b[a != b]
        text = words.tolist()
        want = [next(k for k in range(size + 1) if text[i + k] != text[j + k]) for i, j in zip(a.tolist(), b.tolist())]
        assert shared(a, b).tolist() == want


def test_runs_need_a_rule_that_keeps_periods_apart():
    with pytest.raises(ValueError, match="times"):
        runs_of([np.zeros(9, np.int64)], times=2)


def test_documents_keep_one_period_of_each_run(spark):
    chant = "La la\tlá " * 12
    rows = [(1, None, "x"), (2, "", "x"), (3, f"oh {chant}yes", "x"), (3, f"oh {chant}yes", "x"), (None, " \n ", None), (5, "a b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string").repartition(2)
    found = find_runs(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    got = sorted((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect())
    run = (3, 38, [(1, 36, 3)], "oh La la lá yes")
    assert got == [(0, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), run, run, (5, 3, [], "a b c")]
    assert find_runs(docs.where("false")).count() == 0


def test_strongest_run(spark):
    words = "a b " * 20 + "c " + "d " * 30 + "e " + "d " * 30 + "f g h " * 9
    row = run_digest(find_runs(spark.createDataFrame([(7, words)], "doc_id long, text string"))).first()
    runs = every_run(re.findall(r"\S+", words))
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0]))
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (len(runs), *best, 30_000)
    nothing = run_digest(find_runs(spark.createDataFrame([(7, None)], "doc_id long, text string"))).first()
    assert nothing["n_runs"] == 0 and nothing["start"] is None and nothing["exponent_milli"] is None
