"""Vectorized index arithmetic on flat arrays, so tasks can process many rows per NumPy call.

A ragged array is stored as a flat array of values plus *offsets*: row ``i`` holds
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def multipliers(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which defines a permutation of 64-bit hashes."""
    return np.random.default_rng(seed).integers(0, 1 << 64, count, dtype=np.uint64) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers as varint bytes and offsets. The high bit marks a continuation."""
    remaining = values.view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | 0x80
        pending = np.flatnonzero(remaining > 0x7F)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by ``to_varints`` into integers."""
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(continued := np.flatnonzero(data[positions - 1] > 0x7F)):
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
    return values


def iter_pairs_in_runs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs within each run of equal keys, one distance at a time."""
    left, distance = np.arange(len(keys) - 1), 1
    while len(left := left[keys[left] == keys[left + distance]]):
        yield left, left + distance
        distance += 1
        left = left[left + distance < len(keys)]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node connected to it by the edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


class HashIndex:
    """An inverted index over 64-bit hashes, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._places = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._places]
        self._bits = min(max(len(hashes).bit_length() + 6, 16), 26)
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[self._slots(hashes)] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe position (ascending) and indexed hash position of every match."""
        candidates = np.flatnonzero(self._occupied.take(self._slots(probes)))
        starts = np.searchsorted(self._sorted, probes[candidates], "left")
        match_counts = (
            np.searchsorted(self._sorted, probes[candidates], "right") - starts
        )
        return (
            np.repeat(candidates, match_counts),
            self._places[concat_ranges(starts, match_counts)],
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes * 0x9E3779B97F4A7C15
        slots >>= 64 - self._bits
        return slots.view(np.int64)
