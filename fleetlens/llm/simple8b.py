"""Simple-8b word-aligned coding of token ids.

A 64-bit word holds a selector in its top 4 bits and equally wide ids in the other 60.
Selector 0 is an escape: the word's low bits number an entry of a separate list of ids that
need more than 60 bits.  Selectors 1 to 14 hold the counts and widths of ``PACKINGS``.
"""

from __future__ import annotations

import numpy as np

PACKINGS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4),
            (20, 3), (30, 2), (60, 1)]
_COUNTS = np.array([1] + [count for count, _ in PACKINGS] + [0], np.int64)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packs ids into words, each taking as many of the next ids as fit; also gives the escaped ids."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(n, dtype=np.int32)
    selector = np.zeros(n, np.int8)
    for s, (count, bits) in enumerate(PACKINGS, 1):
        if count > n:
            break
        wide = (ids >> np.uint64(bits)) != 0
        if not wide.any():
            selector[: n - count + 1] = s
            continue
        next_wide = np.minimum.accumulate(np.where(wide, at, np.int32(n))[::-1])[::-1]
        fits = next_wide - at >= count
        if not fits.any():
            break
        selector[fits] = s
    steps, starts, i = _COUNTS[selector].tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts)
    chosen = selector[starts]
    words = np.zeros(len(starts), np.uint64)
    for s, (count, bits) in enumerate(PACKINGS, 1):
        mine = np.flatnonzero(chosen == s)
        if len(mine):
            values = ids[starts[mine][:, None] + np.arange(count)]
            shifted = values << (np.arange(count, dtype=np.uint64) * np.uint64(bits))
            words[mine] = np.bitwise_or.reduce(shifted, axis=1) | np.uint64(s << 60)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, ids[starts[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of packed words: one vectorised step for each selector."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selector]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for s, (count, bits) in enumerate(PACKINGS, 1):
        mine = np.flatnonzero(selector == s)
        if len(mine):
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
            ids[starts[mine][:, None] + np.arange(count)] = (words[mine][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(selector == 0)
    ids[starts[escaped]] = escapes[words[escaped].astype(np.int64)]
    return ids
