"""Suffix arrays of byte strings by induced sorting, in whole-bucket steps."""

from __future__ import annotations

import numpy as np

from shufflelens.llm.batches import ragged

# Bytes of strings that are compared at once, about.
COMPARED_BYTES = 1 << 18

# Pairs of suffixes that are compared at once.
COMPARED_PAIRS = 1 << 16


def _index_type(n: int) -> type:
    """The narrower integer type that holds places in a text of ``n`` bytes: index arrays take most of the memory here."""
    return np.int32 if n < 2**31 - 1 else np.int64


def _by_byte(text: np.ndarray, found: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes, in the order given, to the buckets of their first bytes."""
    if len(found):
        first = text[found]
        order = np.argsort(first, kind="stable")
        ends = np.flatnonzero(np.diff(first[order])) + 1
        for part in np.split(found[order], ends):
            buckets[text[part[0]]].append(part)


def _closure(text: np.ndarray, byte: int, parts: list[np.ndarray]) -> np.ndarray:
    """Suffixes of one bucket with all that they induce in the same bucket (runs of one byte)."""
    front = np.concatenate(parts) if parts else np.zeros(0, _index_type(len(text)))
    parts = [front]
    while len(front):
        front = front[front > 0] - 1
        front = front[text[front] == byte]
        parts.append(front)
    return np.concatenate(parts)


def _induce(text: np.ndarray, leftmost_smaller: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given an order of those that are leftmost-smaller.

    First the larger suffixes (greater than their successor) are induced from
    left to right, then the smaller ones from right to left; each step handles
    a whole bucket of suffixes with the same first byte.
    """
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _by_byte(text, leftmost_smaller, seeds)
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    pending[text[-1]].append(np.array([len(text) - 1], leftmost_smaller.dtype))
    larger = []
    for byte in range(256):
        larger.append(_closure(text, byte, pending[byte]))
        scanned = np.concatenate([larger[byte], *seeds[byte]])
        before = scanned[scanned > 0] - 1
        _by_byte(text, before[text[before] > byte], pending)
    pending = [[] for _ in range(256)]
    ordered = [None] * 256
    for byte in range(255, -1, -1):
        smaller = _closure(text, byte, pending[byte])
        scanned = np.concatenate([smaller, larger[byte][::-1]])
        before = scanned[scanned > 0] - 1
        _by_byte(text, before[text[before] < byte], pending)
        ordered[byte] = np.concatenate([larger[byte], smaller[::-1]])
        larger[byte] = pending[byte] = None
    return np.concatenate(ordered)


def _leftmost_smaller(text: np.ndarray) -> np.ndarray:
    """Suffixes smaller than their successor whose predecessor is larger than them."""
    edges = np.flatnonzero(text[1:] != text[:-1]) + 1
    rises = np.r_[text[edges] > text[edges - 1], False]
    smaller = np.repeat(rises, np.diff(np.r_[0, edges, len(text)]))
    return np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def _equal_strings(text: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the strings of the given sizes (none 0) that start at ``a`` and at ``b`` are equal."""
    ends = np.cumsum(sizes, dtype=np.int64)
    equal = np.empty(len(sizes), bool)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + COMPARED_BYTES, "right")))
        part = slice(at, stop)
        alike = text[ragged(a[part], sizes[part])] == text[ragged(b[part], sizes[part])]
        equal[part] = np.logical_and.reduceat(alike, ends[part] - sizes[part] - done)
        at = stop
    return equal


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, sorted by at least their first ``depth`` bytes.

    Leftmost-smaller substrings are sorted by induction and named; the string
    of names is ranked over doubling lengths, which stop once they span
    ``depth`` bytes; a last induction orders all suffixes.
    """
    n = len(text)
    index = _index_type(n)
    if n < 2:
        return np.arange(n, dtype=index)
    seeds = _leftmost_smaller(text).astype(index)
    if not len(seeds):
        return _induce(text, seeds)
    order = _induce(text, seeds)
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    order = order[is_seed[order]]
    following = np.zeros(n, index)
    following[seeds] = np.r_[seeds[1:], n]
    length = np.minimum(following[order] + 1, n) - order
    last = following[order] == n
    differs = np.ones(len(order), bool)
    same = np.flatnonzero((length[1:] == length[:-1]) & ~last[1:] & ~last[:-1])
    differs[same + 1] = ~_equal_strings(text, order[same], order[same + 1], length[same])
    names = following
    names[order] = np.cumsum(differs)
    rank = names[seeds].astype(np.int64)
    del is_seed, following, names, length, last, differs, same
    span = 1
    while rank.max() < len(rank) and span < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-span] = rank[span:]
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.r_[True, np.diff(key[order]) != 0])
        span *= 2
    return _induce(text, seeds[np.argsort(rank, kind="stable")])


def _shared_bytes(words: np.ndarray, start: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
    """Length of the prefix that the suffixes of each pair share (``other`` negative: 0), read from 8-byte words at every place."""
    shared = np.zeros(len(start), np.int64)
    active = np.flatnonzero(other >= 0)
    a, b = start[active].astype(np.int64), other[active].astype(np.int64)
    while len(active):
        differ = words[a] ^ words[b]
        equal = differ == 0
        lowest = differ[~equal]
        lowest &= ~lowest + np.uint64(1)
        shared[active[~equal]] += np.log2(lowest.astype(np.float64)).astype(np.int64) >> 3
        shared[active[equal]] += 8
        a, b, active = a[equal] + 8, b[equal] + 8, active[equal]
        inside = np.maximum(a, b) < n
        a, b, active = a[inside], b[inside], active[inside]
    return np.minimum(shared, n - np.maximum(start, other))


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix of the array shares with the one before it (first: 0).

    Lengths are computed in text order (permuted): where a suffix and its
    neighbour both continue the pair one byte to the left, the length is one
    less, so bytes are compared only where such a run of pairs begins.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    index = _index_type(n)
    neighbour = np.full(n, -1, index)
    neighbour[suffixes[1:]] = suffixes[:-1]
    place = np.arange(n, dtype=index)
    heads = np.flatnonzero(np.r_[True, np.diff(place - neighbour) != 0] | (neighbour <= 0)
                           | (text[place - 1] != text[np.maximum(neighbour, 0) - 1])).astype(index)
    padded = np.zeros(n + 16, np.uint8)
    padded[:n] = text
    words = np.ndarray((n + 8,), np.uint64, padded, strides=(1,))
    reach = np.empty(len(heads), index)
    for at in range(0, len(heads), COMPARED_PAIRS):
        part = heads[at:at + COMPARED_PAIRS]
        reach[at:at + COMPARED_PAIRS] = part + _shared_bytes(words, part, neighbour[part], n)
    lengths = np.repeat(reach, np.diff(heads, append=index(n))) - place
    lengths[neighbour < 0] = 0
    return np.maximum(lengths, 0)[suffixes]
