"""Document fingerprints by one-permutation MinHash.

The word shingles of a text are hashed once.  A hash's top bits choose one of
the fingerprint's bins, and each bin keeps a few bits of its smallest hash.
Empty bins copy a full one by optimal densification: every bin has its own
random order of all bins, the same for all texts, and takes the first full one.
The share of equal bins in two fingerprints, corrected for bits that agree by
chance, estimates the share of shingles that the texts have in common.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecheck.llm.columns import let

BINS = 256
BITS = 4  # kept of each bin's smallest hash
SHINGLE_WORDS = 5

_PER_WORD = 64 // BITS

# Bins that an empty one tries in turn before all full bins are ranked instead.
_TRIES = 12


def _bin(value: Column) -> Column:
    """The bin of a signed hash; ascending with the hash."""
    return (F.shiftright(value, 56) + BINS // 2).cast("int")


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A hash per word shingle, lower-cased; one for a shorter text, none for a text without words."""

    def hashes(words: Column) -> Column:
        n = F.size(words)
        shingle = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(shingle_words)))
        return F.when(n >= shingle_words, F.transform(F.sequence(F.lit(0), n - shingle_words), shingle)).when(
            n > 0, F.array(F.xxhash64(words))
        ).otherwise(F.array().cast("array<bigint>"))

    return let(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), ""), hashes)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The text's packed bins as ``array<bigint>``; null texts and texts without words share one."""

    def smallest(hashes: Column) -> Column:
        """Of ascending hashes, the first of each bin."""
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def with_gaps(firsts: Column) -> Column:
        """A hash for each bin, null for empty ones."""
        none = F.lit(None).cast("bigint")
        before = lambda i: F.coalesce(_bin(F.get(firsts, i - 1)), F.lit(-1))
        upto = F.flatten(F.transform(firsts, lambda h, i: F.concat(F.array_repeat(none, _bin(h) - before(i) - 1), F.array(h))))
        return F.concat(upto, F.array_repeat(none, F.lit(BINS) - F.size(upto)))

    def densified(bins: Column, firsts: Column) -> Column:
        def value(v: Column, i: Column) -> Column:
            tried = (F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES))
            ranked = F.array_min(F.transform(firsts, lambda h: F.struct(F.xxhash64(i, _bin(h)), h.alias("hash"))))["hash"]
            # Hashed again with the bin, so that a hash copied to many bins agrees by chance in each anew.
            return F.xxhash64(F.coalesce(v, *tried, ranked), i).bitwiseAND(F.lit((1 << BITS) - 1))

        return F.transform(bins, value)

    def packed(bins: Column) -> Column:
        word = lambda w: reduce(Column.bitwiseOR, (F.shiftleft(F.get(bins, w * _PER_WORD + j), BITS * j) for j in range(_PER_WORD)))
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_WORD - 1)), word)

    return let(
        F.sort_array(shingle_hashes(text, shingle_words)),
        lambda hashes: let(
            smallest(hashes), lambda firsts: let(let(with_gaps(firsts), lambda bins: densified(bins, firsts)), packed)
        ),
    )


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprints."""
    lowest = sum(1 << BITS * j for j in range(_PER_WORD))
    lowest -= (lowest >> 63) << 64  # as a signed integer

    def differing(x: Column) -> Column:
        """Number of bins that differ, from the exclusive or of two words."""
        spread = reduce(Column.bitwiseOR, (F.shiftrightunsigned(x, j) for j in range(BITS)))
        return F.bit_count(spread.bitwiseAND(F.lit(lowest)))

    words = F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y)))
    equal = 1 - F.aggregate(words, F.lit(0), lambda s, d: s + d) / BINS
    by_chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (equal - by_chance) / (1 - by_chance))
