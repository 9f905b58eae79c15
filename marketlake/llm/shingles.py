"""Hashes of word shingles, computed over many texts at once on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from marketlake.llm.text_bytes import SPACE, row_blocks

# Text hashed at once; a few arrays of 8 bytes per byte of text live meanwhile.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(SPACE))
# A-Z in lower case; plus one, so that no byte hashes to nothing.
_VALUE = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# The longest powers computed so far in this process.
_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `size` powers of the hash base and of its inverse modulo 2**64."""
    if "known" not in _POWERS or len(_POWERS["known"][0]) < size:
        _POWERS["known"] = tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 2**64)))
    return _POWERS["known"]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word: runs of anything but ASCII white space, A-Z in lower case."""
    blank = np.r_[True, _IS_SPACE[data], True]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(_VALUE[data] * up[:len(data)], dtype=np.uint64)]
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _words_of(text: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, cut between words."""
    found, start = [], 0
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        found.append(word_hashes(text[start:end])[1])
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        total = mix(total + words[place:len(words) - size + 1 + place])
    return total


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """For each row its distinct shingle hashes in ascending order."""
    found = []
    for first, last in row_blocks(ends, BLOCK_BYTES):
        block = data[ends[first]:ends[last]]
        if last - first == 1:
            found.append(np.unique(_shingles(_words_of(block), size)))
            continue
        # Rows touch without a space between them, so each is hashed on its own cut of the shared sums.
        gap = ends[first:last + 1] - ends[first]
        spaced = np.full(len(block) + last - first, 32, np.uint8)
        row = np.repeat(np.arange(last - first), np.diff(gap))
        spaced[np.arange(len(block)) + row] = block
        starts, words = word_hashes(spaced)
        cuts = np.searchsorted(starts, gap + np.arange(last - first + 1))
        found += [np.unique(_shingles(words[a:b], size)) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    return found
