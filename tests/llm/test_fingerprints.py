"""Fingerprints estimate the share of common word runs, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from rentscope.llm.fingerprints import as_text, likeness, with_fingerprints


def runs(text, n=5):
    words = text.lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


@pytest.fixture(scope="module")
def pairs():
    """Texts of 1 to 3000 words with ever less in common, odd ones among them."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioukstrnéß") for _ in range(5))
    rows = [(None, None), (None, ""), ("", "one"), (" \n", "\t"), ("One two", "one  TWO\n"), ("one", "two"), ("a b c d e", "a b c d f")]
    for size in (1, 3, 8, 30, 200, 3000):
        for share in (0.0, 0.2, 0.5, 0.8, 0.95, 1.0):
            for _ in range(12):
                a = [word() for _ in range(size)]
                kept = round(share * size)
                rows.append((" ".join(a), " ".join([*a[:kept], *(word() for _ in range(size - kept))])))
    return rows


def compared(spark, rows):
    a, b = F.col("fingerprint"), F.col("other")
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, a string, b string").repartition(3)
    both = with_fingerprints(with_fingerprints(docs, "b", name="other"), "a")
    return both.select("id", as_text(a).alias("a"), as_text(b).alias("b"), likeness(a, b).alias("near")).orderBy("id").collect()


def test_likeness_is_near_the_true_share(spark, pairs):
    off, signed = [], []
    for (a, b), row in zip(pairs, compared(spark, pairs), strict=True):
        x, y = runs(a or ""), runs(b or "")
        true = len(x & y) / len(x | y) if x | y else 1.0
        assert (row["a"] == row["b"]) == (x == y) and 0 <= row["near"] <= 1
        if len(x) > 40:
            signed.append(row["near"] - true)
        off.append(abs(row["near"] - true))
    assert max(off) < 0.25 and sum(off) / len(off) < 0.03
    assert abs(sum(signed) / len(signed)) < 0.01  # agreement by chance is taken off


def test_no_python_and_no_shuffle(spark, capsys):
    with_fingerprints(spark.createDataFrame([(1, "a")], "id int, text string")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_clashing_column_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "old")], "id int, text string, Fingerprint string")
    assert with_fingerprints(docs).columns == ["id", "text", "fingerprint"]
    assert with_fingerprints(docs.where("false")).count() == 0
