"""Vectorised 64-bit hashes of words and word shingles.

Words are maximal runs of characters other than the six ASCII white-space
characters. A word's hash is a polynomial over its UTF-8 bytes, read off a
running sum over all texts at once, so no loop runs per word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

_BASE = 0x5851F42D4C957F2D
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_PLACES = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    made = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    return made[0], made[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit sways every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: Sequence[str], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the index of its text, in order.

    ``fold_case`` reads A-Z as a-z.
    """
    raw = [x.encode("utf-8", "surrogatepass") for x in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * powers[:len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * inverses[starts])
    bounds = np.cumsum([len(x) + 1 for x in raw])
    return words, np.searchsorted(bounds, starts, "right")


def shingle_hashes(words: np.ndarray, owner: np.ndarray, n_texts: int,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every run of ``size`` words within a text, and its text.

    A text of fewer words, but at least one, has its whole sequence as one.
    """
    counts = np.bincount(owner, minlength=n_texts)
    firsts = np.cumsum(counts) - counts
    total = words * _PLACES[0]
    for k in range(1, size):
        inside = owner[k:] == owner[:-k] if len(owner) > k else np.zeros(0, bool)
        total[:len(inside)][inside] += words[k:][inside] * _PLACES[k]
    place = np.arange(len(words)) - firsts[owner]
    short = counts[owner] < size
    kept = np.where(short, place == 0, place + size <= counts[owner])
    total += np.where(short, counts[owner], 0).astype(np.uint64)
    return mix(total[kept]), owner[kept]
