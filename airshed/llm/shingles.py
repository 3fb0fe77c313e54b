"""Word-shingle sets and fast similarity sketches, vectorised over many texts.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text's
set holds its distinct five-word shingles as 64-bit hashes; a text with fewer
words is one shingle of all its words; a text without words has an empty set.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
#: Coordinates of a sketch, cut into bands of ROWS; two sets of similarity s share
#: at least one band with probability 1 - (1 - s ** ROWS) ** BANDS: 0.999 at 0.75.
ROWS = 6
BANDS = 36
COORDS = ROWS * BANDS

_U = np.uint64
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def distinct(hashes: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``n`` owners' distinct hashes, ascending, and the number of each."""
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.bincount(of[new], minlength=n)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words per text."""
    data = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    # A word's hash is the difference of two prefix sums, moved to a common power.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_UNBASE, len(data))[starts]
                 + (ends - starts).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(starts, ends_of_texts), prepend=0)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and the sizes of the sets."""
    if not texts:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    words, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    n = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    of = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[of]
    width = np.minimum(counts, WORDS)[of]
    hashes = np.zeros(len(of), dtype=np.uint64)
    for k in range(WORDS):
        more = k < width
        hashes[more] = mix(hashes[more] * _U(_BASE) + words[at[more] + k] + _U(k + 1))
    return distinct(hashes, of, len(texts))


def sketches(hashes: np.ndarray, sizes: np.ndarray, coords: int = COORDS) -> np.ndarray:
    """Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) of the sets.

    In each of the first ``coords`` rounds every element is thrown into one random bin; in
    the next ``coords`` rounds all elements go to bin 0, 1, 2, ... A bin keeps its
    least value of the earliest round that reached it, so that every coordinate
    is filled, and a set leaves the rounds as soon as its bins are full.
    """
    n = len(sizes)
    bins = np.full(n * coords, ~_U(0))
    live = np.flatnonzero(sizes)
    of = np.repeat(np.arange(n), sizes)
    for i in range(2 * coords):
        if not len(live):
            break
        h = mix(hashes ^ _U((i + 1) * _BASE % 2**64))
        slot = (h >> _U(32)) % _U(coords) if i < coords else i - coords
        value = _U(i << 54) | (mix(h) >> _U(10))
        np.minimum.at(bins, of * coords + np.asarray(slot).astype(np.int64), value)
        full = (bins.reshape(n, coords)[live] != ~_U(0)).all(axis=1)
        if full.any():
            live = live[~full]
            stays = np.zeros(n, dtype=bool)
            stays[live] = True
            keep = stays[of]
            hashes, of = hashes[keep], of[keep]
    return bins.reshape(n, coords)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of its key."""
    parts = sketch.reshape(len(sketch), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(ROWS):
        key = mix(key * _U(_BASE) + parts[:, :, k])
    return key.view(np.int64)
