"""Tokenize batches of texts into words and shingles, stored as ragged arrays of 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ingot.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from ingot.llm.batches import get_byte_buffers

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Hashes(NamedTuple):
    """A ragged array of hashes for a batch: flat ``values``, with per-text offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of a single text."""
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map indices in ``values`` to text indices and positions within those texts."""
        text_indices = np.searchsorted(self.bounds, indices, "right") - 1
        return text_indices, indices - self.bounds[text_indices]

    def shingles(self, width: int) -> Hashes:
        """Hash each sliding window of ``width`` values. Shorter texts produce no shingles."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        hashes = np.zeros(max(len(self.values) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += self.values[offset : offset + len(hashes)]
        return Hashes(
            splitmix64(hashes[concat_ranges(self.bounds[:-1], counts)]),
            lengths_to_offsets(counts),
        )

    def padded(self, width: int) -> Hashes:
        """Right-pad each non-empty text with zeros to at least ``width`` hashes."""
        counts = np.diff(self.bounds)
        pad_lengths = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        if not pad_lengths.any():
            return self
        padded_values = np.insert(
            self.values, np.repeat(self.bounds[1:], pad_lengths), 0
        )
        return Hashes(padded_values, lengths_to_offsets(counts + pad_lengths))

    def winnow(self, window_size: int) -> np.ndarray:
        """Return the distinct indices of each sliding window's minimum hash, leftmost on ties."""
        indices = np.arange(len(self.values), dtype=np.uint64)
        minima = self.values >> 32 << 32 | indices
        current_width = 1
        while current_width < window_size:
            step = min(current_width, window_size - current_width)
            minima = np.minimum(minima[:-step], minima[step:])
            current_width = current_width + step
        window_starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        )
        min_indices = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
        return min_indices[find_run_offsets(min_indices)[:-1]]


def word_hashes(texts: pa.Array, punctuation: bool = True) -> Hashes:
    """Hash the lowercased words of each text. Null texts produce no hashes.

    If ``punctuation`` is false, punctuation and symbols are treated as word separators.
    """
    data, bounds = _space_padded_bytes(pc.utf8_lower(texts))
    starts, ends = _word_byte_spans(data, punctuation)
    lengths = ends - starts
    # Every text is padded with eight spaces, so an 8-byte read is safe at any offset within it.
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = splitmix64(_leading_bytes(chunks[starts], lengths))
    if len(long_words := np.flatnonzero(lengths > 8)):
        extra_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        parts = _leading_bytes(
            chunks[starts[word_indices] + offsets], lengths[word_indices] - offsets
        )
        parts += offsets.view(np.uint64) * _HASH_MULTIPLIER
        np.add.at(hashes, word_indices, splitmix64(parts))
    return Hashes(hashes, np.searchsorted(starts, bounds))


def word_counts(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    data, bounds = _space_padded_bytes(texts)
    return np.diff(np.searchsorted(_word_byte_spans(data, True)[0], bounds))


def word_spans(text: str, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of each word in the text."""
    data = np.frombuffer(f"{text}  ".encode(), np.uint8)
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    starts, ends = _word_byte_spans(data, punctuation)
    return starts - np.searchsorted(
        continuation_offsets, starts
    ), ends - np.searchsorted(continuation_offsets, ends)


def _space_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    padding = pa.scalar(" " * 8, texts.type)
    return get_byte_buffers(
        pc.binary_join_element_wise(texts.fill_null(""), empty, padding)
    )


def _word_byte_spans(
    data: np.ndarray, punctuation: bool
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = (
        (data != 0x20) & (data - 0x09 > 4) if punctuation else _alphanumeric_mask(data)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = (
        ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )
    # Exclude Latin-1 symbols, general punctuation and CJK punctuation by their UTF-8 prefixes.
    lead_offsets = np.flatnonzero((data == 0xC2) | (data - 0xE2 < 2))
    widths = np.where(
        data[lead_offsets] == 0xC2, 2, 3 * (data[lead_offsets + 1] == 0x80)
    )
    is_word_byte[concat_ranges(lead_offsets, widths)] = False
    return is_word_byte


def _leading_bytes(chunks: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    return chunks << (64 - 8 * np.minimum(byte_counts, 8)).view(np.uint64)
