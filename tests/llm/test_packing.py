"""Packing plans against the fewest sequences possible, on random lengths."""

import random
from collections import Counter

from rentscope.llm.packing import plan_sequences


def fewest(pieces, capacity):
    """By trying every piece in every sequence."""
    best = len(pieces)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(pieces):
            best = len(free)
            return
        for space in {s for s in free if s >= pieces[i]}:
            rest = list(free)
            rest[rest.index(space)] -= pieces[i]
            place(i + 1, rest)
        place(i + 1, [*free, capacity - pieces[i]])

    place(0, [])
    return best


def test_small_plans_take_the_fewest_sequences():
    rng = random.Random(7)
    cases = [(20, [11, 8, 8, 4, 3, 3, 3]), (9, []), (5, [5, 5])]
    for _ in range(400):
        capacity = rng.choice([20, 31, 50])
        cases.append((capacity, [rng.randint(1, capacity // rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 10))]))
    for capacity, pieces in cases:
        plan = plan_sequences(dict(Counter(pieces)), capacity)
        assert all(sum(pattern) <= capacity for pattern, _ in plan)
        assert Counter(piece for pattern, times in plan for piece in pattern * times) == Counter(pieces)
        assert sum(times for _, times in plan) == fewest(sorted(pieces, reverse=True), capacity)
