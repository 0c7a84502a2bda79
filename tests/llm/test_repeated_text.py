"""Repeated passages around crowded anchors, on texts made up for the tests."""

import random
from collections import Counter

import pytest

from rentscope.llm.repeated_text import remove_repeated_text


def left_over(texts, length):
    """The bytes of each text outside strings of ``length`` bytes that occur again."""
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        kept.append(bytes(b for b, g in zip(t, gone) if not g))
    return kept


@pytest.mark.parametrize("seed, length", [(1, 200), (2, 200), (3, 130), (4, 57)])
def test_a_crowd_around_one_passage(spark, seed, length):
    rng = random.Random(seed)
    noise = lambda n: bytes(rng.choices(b"abcdefgh ", k=n))
    passages = [noise(rng.choice([60, length - 1, length, length + 90])) for _ in range(3)]
    sides = [noise(170) for _ in range(5)]
    texts = []
    for _ in range(90):
        before, after = (rng.choice([noise(rng.randrange(200)), rng.choice(sides)[rng.randrange(170):]]) for _ in range(2))
        texts.append(before + rng.choice(passages) + after[::rng.choice([1, 1, -1])])
    texts += [b"", passages[0], passages[1] * 3, b"a" * 700]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_text(docs, length, crowd=3).collect()}
    assert [found[i] for i in range(len(texts))] == left_over(texts, length)
