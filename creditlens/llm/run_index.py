"""Repeated windows of a small text, from a run-length compressed Burrows-Wheeler transform.

Sorting all suffixes puts repeats next to each other.  The transform (the byte before each
suffix, in sorted order) falls into few runs where a text is repetitive.  Suffix positions
are kept at run ends only: inside a run, moving one byte on keeps both neighbours and
shortens their common prefix by one, so the matching statistics of every position follow
from those at run ends, and a long match that starts inside a run lies within one that
starts at its end.
"""

from __future__ import annotations

import numpy as np

_PACK = 7  # symbols compared at once, 9 bits each: 0 is the end, 1 the mark between pieces, then bytes


def _packed(symbols: np.ndarray) -> np.ndarray:
    padded = np.r_[symbols, np.zeros(_PACK, np.int64)]
    out = np.zeros(len(symbols), np.int64)
    for i in range(_PACK):
        out = (out << 9) + padded[i:i + len(symbols)]
    return out


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where a new value begins, and which values occur once."""
    new = np.r_[True, keys[1:] != keys[:-1]]
    return new, new & np.r_[new[1:], True]


def suffix_order(packed: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling of open groups."""
    n = len(packed)
    order = np.argsort(packed)
    new, single = _groups(packed[order])
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = np.maximum.accumulate(np.where(new, np.arange(n), 0)), -1
    slots, step = np.flatnonzero(~single), _PACK
    while len(slots):
        at = order[slots]
        keys = rank[at] * (n + 1) + rank[np.minimum(at + step, n)] + 1
        turn = np.argsort(keys)
        at, keys = at[turn], keys[turn]
        order[slots] = at
        new, single = _groups(keys)
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        slots, step = slots[~single], 2 * step
    return order


def run_end_matches(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of positions at the ends of runs whose common prefix has `least` bytes or more."""
    packed = _packed(symbols)
    order = suffix_order(packed)
    before = np.where(order > 0, symbols[order - 1], 0)
    head = np.flatnonzero(before[1:] != before[:-1])
    a, b = order[head], order[head + 1]
    length = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    packed, symbols = np.r_[packed, -1], np.r_[symbols, -1]
    n = len(packed) - 1

    def grow(table: np.ndarray, step: int, live: np.ndarray) -> np.ndarray:
        x, y = a[live] + length[live], b[live] + length[live]
        live = live[(np.maximum(x, y) < n) & (table[np.minimum(x, n)] == table[np.minimum(y, n)])]
        length[live] += step
        return live

    while len(live):
        live = grow(packed, _PACK, live)
    live = np.flatnonzero(length > least - _PACK)
    while len(live):
        live = grow(symbols, 1, live)
    long = length >= least
    return a[long], b[long], length[long]


def repeated_spans(pieces: list[bytes], window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per piece, starts and ends of the maximal spans covered by windows that occur twice or more."""
    joined = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum([len(p) + 1 for p in pieces])  # behind each piece's mark
    joined[ends - 1] = 1
    a, b, length = run_end_matches(joined, window)
    n = len(joined)
    edges = np.zeros(n + 1, np.int64)
    for start in (a, b):
        np.add.at(edges, start, 1)
        np.add.at(edges, start + length - window + 1, -1)
    starts = np.flatnonzero(np.cumsum(edges)[:n] > 0)
    starts = starts[starts + window < ends[np.searchsorted(ends, starts, "right")]]  # inside one piece
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    covered = np.r_[0, np.cumsum(edges)[:n] > 0, 0].astype(np.int8)
    change = np.diff(covered)
    low, high = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    first = np.r_[0, ends[:-1]]
    cut = np.searchsorted(low, first)
    return [(low[i:j] - f, high[i:j] - f) for i, j, f in zip(cut, [*cut[1:], len(low)], first)]
