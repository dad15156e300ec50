"""Fingerprints of texts by winnowing, as Spark expressions.

Every run of ``k`` words has a hash, and of each ``window`` such hashes in a row
the smallest is kept, the rightmost of equal ones. Two texts that share
``window + k - 1`` words in a row therefore share a kept hash at that passage. Each kept
hash carries its position, so that such passages can be found again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS, WINDOW = 5, 8
#: The low bits of a kept hash hold its position, counted down so that the smallest is the rightmost.
PLACE_BITS = 24
_LAST = (1 << PLACE_BITS) - 1


def fingerprint(text: Column, k: int = WORDS, window: int = WINDOW) -> Column:
    """Return the kept hashes of a text, an array of longs in order of position.

    Words are separated by white space. A text of under ``k`` words has one hash
    over all of them, and a null text or one without words has none. ``window`` is a power
    of two. Positions from 16,777,215 on are kept as that one.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r\x0b\x0c")), r"[\x20\x09-\x0D]+")
    rolled = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, k)]))
    hashes = _named(F.transform(words, lambda w: F.xxhash64(w)), rolled)
    whole = F.slice(hashes, 1, F.greatest(F.lit(1), F.size(words) - (k - 1)))
    packed = F.transform(whole, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, PLACE_BITS + 1), PLACE_BITS)
                         + F.greatest(F.lit(_LAST) - i, F.lit(0)))
    return F.when(F.get(words, F.lit(0)) == "", F.array().cast("array<long>")).otherwise(_smallest(packed, window))


def _named(value: Column, use) -> Column:
    """Return ``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _smallest(packed: Column, window: int) -> Column:
    """Return the distinct minima of all windows, each pass doubling the span of a minimum."""
    def doubled(span: int):
        return lambda x: F.zip_with(x, F.slice(x, span + 1, F.greatest(F.size(x), F.lit(1))), lambda a, b: F.least(a, b))

    span, found = 1, packed
    while span < window:
        found = _named(found, doubled(span))
        span *= 2
    full = lambda x: F.slice(x, 1, F.greatest(F.lit(1), F.size(x) - (window - 1)))
    return F.array_distinct(_named(found, full))


def hashes(kept: Column) -> Column:
    """Return the distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, PLACE_BITS)))


def positions(kept: Column) -> Column:
    """Return the word at which each kept hash begins, from 0."""
    return F.transform(kept, lambda x: (F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Return the part of the hashes of two fingerprints that both have, 0 to 1; two empty ones are alike."""
    x, y = hashes(a), hashes(b)
    both = F.size(F.array_intersect(x, y))
    return F.when((F.size(x) == 0) & (F.size(y) == 0), F.lit(1.0)).otherwise(both / (F.size(x) + F.size(y) - both))
