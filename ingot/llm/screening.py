"""Filter out short matches that cannot extend to a passage, without shuffling their texts.

Most matches in a large corpus are a few words that two texts share by chance. A *sketch* keeps two
bits of each word's hash. Equal words have equal bits, so the edit distance between sketches is a
lower bound on that between the texts: a match rejected on its sketches would also be rejected on
its texts. The remaining matches are checked again once their words have been fetched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ingot.llm import arrays, batches
from ingot.llm.chaining import NEAR
from ingot.llm.words import word_hashes
from ingot.operators.keyed import lookup_join

# Sketch bytes needed to cover a short match and its alignment context on both sides.
_WINDOW_BYTES = 3 * NEAR // 4 + 2
# Sketches are joined in blocks of this size, which overlap by one window.
_BLOCK_BYTES = 512
# Words per 64-bit limb, at one bit each, leaving room for a carry.
_LIMB_WORDS = 48


def drop_spurious_matches(
    segments_df: DataFrame, corpus_df: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Drop single-segment chains that cannot be part of a passage.

    Only segments with ``is_lone`` set and fewer than ``NEAR`` words are checked.
    """
    sketches_df = batches.map_texts(
        corpus_df, _compute_sketches, "id bigint, block bigint, sketch binary"
    )
    output_schema = segments_df.drop("is_lone").schema
    for id_col, start_col, window_col in (
        ("source_id", "source_start", "theirs"),
        ("doc_id", "start", "ours"),
    ):
        first_byte = f"(greatest({start_col} - {NEAR}, 0) DIV 4)"
        keyed_df = segments_df.selectExpr(
            "*", f"{id_col} AS id", f"{first_byte} DIV {_BLOCK_BYTES} AS block"
        )
        window_size = f"({start_col} + length + {NEAR} + 3) DIV 4 - {first_byte}"
        slice_size = f"if(is_lone AND length < {NEAR}, {window_size}, 0)"
        sketch_window = expr(
            f"substring(sketch, int({first_byte} % {_BLOCK_BYTES}) + 1, int({slice_size}))"
        )
        joined_df = lookup_join(keyed_df, sketches_df, ["id", "block"])
        segments_df = joined_df.withColumn(window_col, sketch_window).drop(
            *sketches_df.columns
        )

    def filter_batch(batch: pa.RecordBatch) -> list:
        is_lone, lengths = batches.to_numpy_columns(batch, "is_lone", "length")
        keep_mask = ~is_lone | (lengths >= NEAR)
        if len(check_idx := np.flatnonzero(~keep_mask)):
            keep_mask[check_idx] = _may_extend_to_passage(
                batch.take(check_idx), min_words, min_identity
            )
        return batch.select(output_schema.names).filter(keep_mask).columns

    return batches.map_batches(segments_df, filter_batch, output_schema.toDDL())


def may_lie_in_passage(
    doc_words: np.ndarray,
    source_words: np.ndarray,
    matches: np.ndarray,
    max_extension: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return a mask that is False where no passage within ``max_extension`` words covers a match.

    The rows of ``matches`` hold the start positions in both word arrays, the match lengths, and
    the number of document words before and after each match. Words are compared on 16 bits, and a
    context window may overrun into the adjacent text in the array. Both approximations can only
    underestimate the edit count.
    """
    doc_words, source_words = doc_words.astype(np.uint16), source_words.astype(
        np.uint16
    )
    steps = np.arange(max_extension)
    masks = [np.zeros(0, bool)]
    batch_size = max(batches.SLICE_BYTES // (4 * max_extension), 1)
    for batch_start in range(0, matches.shape[1], batch_size):
        starts, source_starts, lengths, *context_lengths = matches[
            :, batch_start : batch_start + batch_size
        ]
        offsets = np.stack(np.broadcast_arrays(-1 - steps, lengths[:, None] + steps))
        doc_context, source_context = (
            words.take(positions[:, None] + offsets, mode="clip")
            .reshape(-1, max_extension)
            .T.copy()
            for words, positions in ((doc_words, starts), (source_words, source_starts))
        )
        edits = _count_unmatched_words(doc_context, source_context).astype(float)
        edits[1:][steps[:, None] >= np.concatenate(context_lengths)] = np.inf
        masks.append(_fits_edit_budget(edits, lengths, min_words, min_identity))
    return np.concatenate(masks)


def _compute_sketches(batch: pa.RecordBatch) -> list:
    words = word_hashes(batch["text"])
    word_counts = np.diff(words.bounds)
    offsets = arrays.lengths_to_offsets(-(-word_counts // 4))
    bits = np.zeros(4 * offsets[-1], np.uint8)
    bits[arrays.concat_ranges(4 * offsets[:-1], word_counts)] = (
        words.values.astype(np.uint8) & 3
    )
    data = bits[0::4] | bits[1::4] << 2 | bits[2::4] << 4 | bits[3::4] << 6
    block_counts = -(-np.diff(offsets) // _BLOCK_BYTES)
    doc_idx = arrays.owners(arrays.lengths_to_offsets(block_counts))
    block_ids = arrays.concat_ranges(0, block_counts)
    block_starts = offsets[doc_idx] + block_ids * _BLOCK_BYTES
    sizes = np.minimum(
        offsets[doc_idx + 1] - block_starts, _BLOCK_BYTES + _WINDOW_BYTES
    )
    sketches = batches.to_binary_column(
        data[arrays.concat_ranges(block_starts, sizes)],
        arrays.lengths_to_offsets(sizes),
    )
    return [batch["doc_id"].take(doc_idx), block_ids, sketches]


def _may_extend_to_passage(
    matches: pa.RecordBatch, min_words: int, min_identity: float
) -> np.ndarray:
    """Use the sketches to check whether each match can reach ``min_words`` within its edit budget."""
    starts, source_starts, lengths = batches.to_numpy_columns(
        matches, "start", "source_start", "length"
    )
    doc_context = _context_windows(matches["ours"], starts, lengths, outside=4)
    source_context = _context_windows(
        matches["theirs"], source_starts, lengths, outside=5
    )
    return _fits_edit_budget(
        _prefix_edit_distances(doc_context, source_context),
        lengths,
        min_words,
        min_identity,
    )


def _fits_edit_budget(
    edits: np.ndarray, lengths: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Check whether each match can extend to ``min_words`` while meeting ``min_identity``.

    Row ``n`` of ``edits`` holds the cost of extending each match by ``n`` words on either side.
    """
    max_extension = len(edits) - 1
    extensions = np.arange(max_extension + 1)[:, None]
    budget_before, budget_after = np.hsplit((1 - min_identity) * extensions - edits, 2)
    for i in reversed(range(max_extension)):
        np.maximum(budget_after[i], budget_after[i + 1], out=budget_after[i])
    words_needed = min_words - lengths.astype(np.int64) - extensions
    budget = budget_before + np.take_along_axis(
        budget_after, np.clip(words_needed, 0, max_extension), 0
    )
    return (
        (words_needed <= max_extension)
        & (budget >= -(1 - min_identity) * lengths - 1e-6)
    ).any(0)


def _context_windows(
    sketch_windows: pa.Array, starts: np.ndarray, lengths: np.ndarray, outside: int
) -> np.ndarray:
    """Unpack one column of left context per match, followed by one of right context per match.

    Words are ordered nearest first. Out-of-range positions are padded with ``outside``.
    """
    data, offsets = batches.get_byte_buffers(sketch_windows)
    bits = np.column_stack([data >> shift & 3 for shift in (0, 2, 4, 6)]).ravel()
    match_starts = 4 * offsets[:-1] + starts - np.maximum(starts - NEAR, 0) // 4 * 4
    context_starts = np.concatenate([match_starts - 1, match_starts + lengths])
    context_lengths = np.concatenate([starts, 4 * offsets[1:] - match_starts - lengths])
    directions = np.repeat([-1, 1], len(starts))
    words = np.stack(
        [bits.take(context_starts + directions * n, mode="clip") for n in range(NEAR)]
    )
    words[np.arange(NEAR)[:, None] >= context_lengths] = outside
    return words


def _prefix_edit_distances(
    doc_words: np.ndarray, source_words: np.ndarray
) -> np.ndarray:
    """Compute, per column, each document prefix's minimum edit distance to any source prefix."""
    row = np.repeat(
        np.arange(len(source_words) + 1, dtype=np.uint8)[:, None],
        source_words.shape[1],
        1,
    )
    min_distances = [row.min(0)]
    for word in doc_words:
        prev_row, row = row, row + 1
        np.minimum(
            row[1:], prev_row[:-1] + (source_words != word).view(np.uint8), out=row[1:]
        )
        for i in range(len(source_words)):
            np.minimum(row[i + 1], row[i] + 1, out=row[i + 1])
        min_distances.append(row.min(0))
    return np.stack(min_distances)


def _count_unmatched_words(
    doc_words: np.ndarray, source_words: np.ndarray
) -> np.ndarray:
    """Count, per column, the words of each document prefix outside a longest common subsequence.

    Each unmatched word costs one edit. A bit-parallel algorithm computes all prefixes at once.
    """
    carries = np.zeros(source_words.shape, np.uint64)
    bits = [np.zeros((1, doc_words.shape[1]), np.uint8)]
    for limb_start in range(0, len(doc_words), _LIMB_WORDS):
        limb = doc_words[limb_start : limb_start + _LIMB_WORDS]
        octets = np.zeros((8, *source_words.shape), np.uint8)
        for i in reversed(range(len(limb))):
            octet = octets[i // 8]
            octet += octet
            octet += (source_words == limb[i]).view(np.uint8)
        match_masks = np.stack(octets, -1).view("<u8")[..., 0]
        limb_mask = np.uint64((1 << len(limb)) - 1)
        unmatched = np.full(doc_words.shape[1], limb_mask)
        for match_mask, carry in zip(match_masks, carries, strict=True):
            matched = unmatched & match_mask
            total = unmatched + matched + carry
            np.right_shift(total, len(limb), out=carry)
            unmatched = (total & limb_mask) | (unmatched - matched)
        octets = unmatched.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits.append(np.unpackbits(octets, 1, len(limb), "little").T)
    return np.cumsum(np.concatenate(bits), 0, np.int16)
