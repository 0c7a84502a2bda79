"""Suffix arrays by linear grouping construction.

Suffixes are first grouped by their Lyndon prefix: the text from the suffix up to the next smaller
suffix. Groups are final in descending order. A final group's members each belong to the suffix
their previous-smaller pointer names, whose prefix they lengthen, so those move up into groups of
their own. Then one pass over the ranks puts each group's suffixes in order, by the rank of what
follows their prefix. No substring is renamed, and nothing recurs.
"""

from __future__ import annotations

from itertools import groupby


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the sorted suffixes of ``text``, whose last symbol is its only smallest one."""
    n = len(text)
    members: list[list[int]] = []
    number = {}
    for symbol in sorted(set(text)):
        number[symbol] = len(members)
        members.append([])
    group = [number[symbol] for symbol in text]
    for i, g in enumerate(group):
        members[g].append(i)
    above = [*range(1, len(members)), -1]
    below = [*range(-1, len(members) - 1)]
    smaller, final = [-1] * n, [False] * n
    current, descending = len(members) - 1, []
    while current >= 0:
        own = members[current] = [i for i in members[current] if group[i] == current]
        parents = []
        for i in own:
            final[i] = True
            j = i - 1
            while j >= 0 and final[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                parents.append(j)
        moved: dict[tuple[int, int], list[int]] = {}
        for parent, children in groupby(parents):
            moved.setdefault((-sum(1 for _ in children), group[parent]), []).append(parent)
        for (_, old), longer in sorted(moved.items()):  # more children make a larger prefix
            new, over = len(members), above[old]
            members.append(longer)
            above.append(over)
            below.append(old)
            above[old] = new
            if over >= 0:
                below[over] = new
            for i in longer:
                group[i] = new
        descending.append(current)
        current = below[current]
    free, at = [0] * len(members), 0
    for g in reversed(descending):
        free[g] = at
        at += len(members[g])
    order = [-1] * n
    order[0] = n - 1
    placed = [False] * n
    placed[n - 1] = True
    for rank in range(n):
        j = order[rank] - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            order[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return order


def longest_matches(text: list[int], weights: list[int], end_symbols: int) -> list[int]:
    """For each position, the weight of the longest match that starts there and elsewhere.

    Symbols below ``end_symbols`` end a string, and no match goes past them.
    """
    order = suffix_array(text)
    n = len(text)
    rank = [0] * n
    for r, i in enumerate(order):
        rank[i] = r
    total = [0]
    for w in weights:
        total.append(total[-1] + w)
    best, h = [0] * n, 0
    for i in range(n):
        if rank[i]:
            j = order[rank[i] - 1]
            while text[i + h] == text[j + h] and text[i + h] >= end_symbols:
                h += 1
            match = total[i + h] - total[i]
            best[i] = max(best[i], match)
            best[j] = max(best[j], match)
            h = max(h - 1, 0)
        else:
            h = 0
    return best
