"""Document fingerprints: one-permutation MinHash, packed to the low-order bits.

Every run of ``words`` lower-case words is hashed once. The top bits of a hash name its bin, and
each bin keeps its smallest hash. A bin that stays empty borrows from a filled one: it tries bins
in a random order of its own, the same in every document, until it meets a filled one (optimal
densification). Of each bin only ``BITS`` low-order bits are stored, so two unlike texts still
agree in one of 2**BITS bins by chance; ``likeness`` takes that share off again.

All of it is made of column functions and runs inside the scan.

A text of fewer words counts as one run. Null texts and texts without words have an empty
fingerprint: they are wholly alike, and unlike every other text. Equal texts have equal
fingerprints.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.batches import without

BINS, BITS = 256, 4
#: Bits of a hash below those that name its bin; all set, they mark the end of a bin.
REST = (1 << 56) - 1
#: An array of longs holds so many bins in each.
PER_LONG = 64 // BITS
TRIES = 8


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, words: int = 5) -> Column:
    """The fingerprint of a text column, as an array of longs."""
    split = F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"\s+"), "")
    packed = lambda all_words: F.when(F.size(all_words) > 0, bound(_smallest(_runs(all_words, words)), _packed))
    return F.coalesce(bound(split, packed), F.array().cast("array<bigint>"))


def _runs(all_words: Column, words: int) -> Column:
    """A hash of each run of ``words`` words."""
    firsts = F.slice(all_words, 1, F.greatest(F.size(all_words) - (words - 1), F.lit(1)))
    return F.transform(firsts, lambda word, i: F.xxhash64(word, *(F.get(all_words, i + k) for k in range(1, words))))


def _smallest(hashes: Column) -> Column:
    """The smallest hash of every bin; an empty bin has its end mark."""
    ends = F.array(*(F.lit((b << 56) | REST) for b in range(-BINS // 2, BINS // 2)))
    bin_of = lambda h: F.shiftright(h, 56)
    return bound(F.sort_array(F.concat(hashes, ends)), lambda ordered: F.filter(
        ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1)))
    ))


def _packed(smallest: Column) -> Column:
    """``BITS`` bits of every bin, after empty bins have borrowed."""
    low = (1 << BITS) - 1
    filled = lambda h: h.bitwiseAND(F.lit(REST)) != REST
    lent = lambda h, i: F.xxhash64(h, i).bitwiseAND(F.lit(low))  # differs from bin to bin

    def bits(held: Column, all_held: Column) -> Column:
        # where few are filled, all are compared: the first in the order has the smallest hash
        turn = lambda i: lambda h: F.xxhash64(i, F.shiftright(h, 56)).bitwiseAND(F.lit(~low)).bitwiseOR(lent(h, i))
        rest = lambda i: F.array_min(F.transform(all_held, turn(i))).bitwiseAND(F.lit(low))
        tried = lambda i: F.coalesce(*(F.get(held, F.get(order, i)) for order in orders))
        return F.transform(held, lambda h, i: F.coalesce(h.bitwiseAND(F.lit(low)), lent_or_null(tried(i), i), rest(i)))

    # xxhash64 skips nulls, so an attempt that failed is told by its value
    lent_or_null = lambda h, i: bound(h, lambda h: F.when(h.isNotNull(), lent(h, i)))
    orders = [F.array(*map(F.lit, order)) for order in _orders()]
    both = F.struct(
        F.transform(smallest, lambda h: F.when(filled(h), h)).alias("held"), F.filter(smallest, filled).alias("all_held")
    )
    add = lambda done, b: F.shiftleft(done, BITS).bitwiseOR(b)
    return bound(bound(both, lambda x: bits(x["held"], x["all_held"])), lambda all_bits: F.transform(
        F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)),
        lambda k: F.aggregate(F.slice(all_bits, k * PER_LONG + 1, PER_LONG), F.lit(0).cast("long"), add),
    ))


def _orders() -> list[list[int]]:
    """The first ``TRIES`` bins that each bin tries to borrow from."""
    return [[zlib.crc32(b"%d %d" % (attempt, b)) % BINS for b in range(BINS)] for attempt in range(TRIES)]


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of word runs that two texts have in common, from 0 to 1."""
    ones = sum(1 << (BITS * k) for k in range(PER_LONG))

    def differing(x: Column, y: Column) -> Column:
        either = lambda d: F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(ones)))
        return bound(x.bitwiseXOR(y), lambda d: either(d.bitwiseOR(F.shiftrightunsigned(d, 2))))

    differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << BITS)
    share = ((1 - differ / F.lit(BINS)) - chance) / (1 - chance)
    none = (F.size(a) == 0) | (F.size(b) == 0)
    return F.when(none, (F.size(a) == F.size(b)).cast("double")).otherwise(F.greatest(share, F.lit(0.0)))


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 5, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every text; an input column of that name is replaced."""
    kept = without(docs, *({name} - {text}))
    return kept.withColumn(name, fingerprint(F.col(text), words))
