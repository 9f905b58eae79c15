"""Suffix arrays of one shard of text in numpy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np

# Sort keys pack two ranks and a position into 63 bits, so a shard holds less than 2 ** 21 bytes.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 2
_MASK = (1 << _BITS) - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of `text` in lexicographic order."""
    n = len(text)
    if n > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    padded = np.r_[text.astype(np.int64) + 1, np.zeros(4, np.int64)]
    key = np.zeros(n, np.int64)
    for place in range(4):
        key = key << 9 | padded[place:n + place]
    key = np.sort(key << _BITS | np.arange(n))
    order = key & _MASK
    # A suffix's rank is the place of the first suffix that starts with the same `sorted_by` bytes.
    first = np.r_[True, key[1:] >> _BITS != key[:-1] >> _BITS][:n]
    places = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank = np.zeros(n, np.int64)
    rank[order] = places
    sorted_by = 4
    tied = ~(first & np.r_[first[1:], True][:n])
    active = np.sort(order[tied])
    while len(active):
        after = active + sorted_by
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = np.sort(rank[active] << 2 * _BITS | second << _BITS | active)
        own, group = key & _MASK, key >> 2 * _BITS
        number = np.arange(len(key))
        starts = np.r_[True, group[1:] != group[:-1]]
        place = group + number - np.maximum.accumulate(np.where(starts, number, 0))
        order[place] = own
        first = np.r_[True, key[1:] >> _BITS != key[:-1] >> _BITS]
        rank[own] = np.maximum.accumulate(np.where(first, place, 0))
        tied = ~(first & np.r_[first[1:], True])
        active = np.sort(own[tied])
        sorted_by *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the bytes its suffix shares with the one before; 0 for the first.

    Kasai's lemma, for all positions at once: where the bytes before two neighbours agree, the shared
    prefix is one shorter than that of the position before. Only the others are compared.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (before > 0) & (at > 0)
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    start = np.flatnonzero(~follows)
    words = np.ndarray((n + 1,), "<u8", np.r_[text, np.zeros(8, np.uint8)].tobytes(), 0, (1,))
    shared = np.zeros(n, np.int64)
    left = start[before[start] >= 0]
    a, b = left.copy(), before[left]
    while len(left):
        equal = (words[np.minimum(a, n)] == words[np.minimum(b, n)]) & (np.maximum(a, b) + 8 <= n)
        done = ~equal
        if done.any():
            tail, x, y = np.zeros(done.sum(), np.int64), a[done], b[done]
            open_ = np.ones(len(tail), bool)
            for _ in range(8):
                open_ &= np.maximum(x, y) + tail < n
                same = text[np.minimum(x + tail, n - 1)] == text[np.minimum(y + tail, n - 1)]
                open_ &= same
                tail += open_
            shared[left[done]] = x + tail - left[done]
        left, a, b = left[equal], a[equal] + 8, b[equal] + 8
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return (shared[last] - (at - last))[order]
