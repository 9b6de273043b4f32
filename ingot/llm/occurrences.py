"""Match every seed in a corpus to its first occurrence, with roughly one seed per word.

One row per seed would be several times larger than the texts, so seeds are shuffled in packets.

1. Each task deduplicates the seeds within a *chunk* of documents and hash-partitions the first
   occurrences into *buckets*. Even a very frequent seed reaches its bucket only once per chunk.
2. Group by bucket to match each remaining duplicate to its first occurrence in the corpus.
3. Group by chunk to propagate those matches to the duplicates within the chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ingot.llm import arrays, batches

# Batches are buffered into a chunk until it has at least this many seeds.
CHUNK_SEEDS = 1 << 20

_RUN_SCHEMA = "doc_id bigint, source_id bigint, start int, source_start int, seeds int"
# A packet with a negative bucket holds intra-chunk runs and passes through the bucket stage as is.
_PACKET_SCHEMA = "bucket bigint, chunk bigint, seeds binary, size bigint, places binary"


def find_repeated_runs(
    df: DataFrame,
    extract_seeds: batches.BatchTransform,
    rebatch: batches.Rebatcher,
    num_buckets: int,
    last: bool = False,
) -> DataFrame:
    """Find maximal runs of consecutive ``seeds`` whose first occurrences are also consecutive.

    A run begins at ``start`` in ``doc_id``, and first occurs at ``source_start`` in ``source_id``.
    Each partition of ``df`` must be sorted by document, and ``rebatch`` must not split documents.
    ``extract_seeds`` returns the hashes, document IDs and starts of a batch's seeds, in word order.
    If ``last`` is set, a seed's source is its last position in the first document containing it.
    """

    def emit_packets(
        input_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(
            map(
                extract_seeds,
                rebatch(batch for batch in input_batches if batch.num_rows),
            )
        ):
            yield from _partition_seeds(*chunk, num_buckets, last).to_batches()

    matches_df = (
        df.mapInArrow(emit_packets, _PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_cross_chunk_matches, _PACKET_SCHEMA)
    )
    return matches_df.groupBy("chunk").applyInArrow(_build_chunk_runs, _RUN_SCHEMA)


def expand_runs(
    runs: Sequence[np.ndarray], run_lengths: np.ndarray
) -> list[np.ndarray]:
    """Expand runs into per-seed document IDs, source IDs, starts and source starts."""
    doc_ids, source_ids, starts, source_starts = (
        np.repeat(column, run_lengths) for column in runs
    )
    offsets = arrays.concat_ranges(0, run_lengths)
    return [doc_ids, source_ids, starts + offsets, source_starts + offsets]


def _collapse_into_runs(*matches: np.ndarray) -> list[np.ndarray]:
    doc_ids, source_ids, starts, source_starts = matches
    indices = np.arange(len(doc_ids))
    offsets = arrays.find_run_offsets(
        doc_ids, source_ids, starts - indices, source_starts - indices
    )
    return [*(column[offsets[:-1]] for column in matches), np.diff(offsets)]


def _iter_chunks(
    seed_batches: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    buffer, num_seeds = [], 0
    for seed_batch in seed_batches:
        buffer.append(seed_batch)
        if (num_seeds := num_seeds + len(seed_batch[0])) >= CHUNK_SEEDS:
            chunk, buffer, num_seeds = _stacked(buffer), [], 0
            yield chunk
    if num_seeds:
        yield _stacked(buffer)


def _stacked(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _partition_seeds(
    seeds: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    num_buckets: int,
    last: bool,
) -> pa.Table:
    """Hash-partition a chunk's seeds into packets, using its first document ID as the chunk ID."""
    indices = np.arange(len(seeds))
    offsets = arrays.find_run_offsets(doc_ids)
    ranks = (
        np.repeat(offsets[:-1] + offsets[1:], np.diff(offsets)) - indices
        if last
        else indices
    )
    first_idx = _first_occurrence_indices(seeds, ranks)
    unique_idx = np.flatnonzero(first_idx == indices)
    dup_idx = np.flatnonzero(first_idx != indices)
    bucket_ids = (seeds[unique_idx] % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    unique_idx = unique_idx[order]
    bucket_ids = bucket_ids[order].astype(np.int64)
    packets = _build_packets(
        bucket_ids,
        np.full(len(unique_idx), doc_ids[0]),
        [doc_ids[unique_idx], starts[unique_idx]],
        seeds[unique_idx],
    )
    runs = _collapse_into_runs(
        doc_ids[dup_idx],
        doc_ids[first_idx[dup_idx]],
        starts[dup_idx],
        starts[first_idx[dup_idx]],
    )
    chunk_ids = np.full(len(runs[0]), doc_ids[0])
    return pa.concat_tables(
        [packets, _build_packets(chunk_ids | -(1 << 63), chunk_ids, runs)]
    )


def _find_cross_chunk_matches(packets: pa.Table) -> pa.Table:
    """Return matches for the seeds in a bucket that first occur in another chunk."""
    if packets["bucket"][0].as_py() < 0:
        return packets
    seeds = batches.get_byte_buffers(packets["seeds"].combine_chunks())[0].view(
        np.uint64
    )
    doc_ids, starts = _places(packets, 2)
    first_idx = _first_occurrence_indices(seeds, doc_ids)
    dup_idx = np.flatnonzero(first_idx != np.arange(len(seeds)))
    bucket_ids, chunk_ids, sizes = batches.to_numpy_columns(
        packets, "bucket", "chunk", "size"
    )
    packet_idx = arrays.owners(arrays.lengths_to_offsets(sizes))[dup_idx]
    matches = [
        doc_ids[dup_idx],
        doc_ids[first_idx[dup_idx]],
        starts[dup_idx],
        starts[first_idx[dup_idx]],
    ]
    return _build_packets(bucket_ids[packet_idx], chunk_ids[packet_idx], matches)


def _build_chunk_runs(packets: pa.Table) -> pa.Table:
    """Merge a chunk's cross-chunk and intra-chunk matches into ``_RUN_SCHEMA`` rows."""
    is_cross_chunk = pc.field("bucket") >= 0
    cross_chunk_matches = _places(packets.filter(is_cross_chunk), 4)
    *runs, run_lengths = _places(packets.filter(~is_cross_chunk), 5)
    doc_ids, source_ids, starts, source_starts = _stacked(
        [cross_chunk_matches, expand_runs(runs, run_lengths)]
    )
    unique_doc_ids = np.unique(doc_ids[arrays.find_run_offsets(doc_ids)[:-1]])
    position_keys = np.searchsorted(unique_doc_ids, doc_ids) << 32 | starts
    order = np.argsort(position_keys)

    # The source of an intra-chunk duplicate may itself match an earlier occurrence in another chunk.
    local_idx = np.arange(len(cross_chunk_matches[0]), len(doc_ids))
    lookup_keys = (
        np.searchsorted(unique_doc_ids, source_ids[local_idx]) << 32
        | source_starts[local_idx]
    )
    match_idx = order.take(
        np.searchsorted(position_keys[order], lookup_keys), mode="clip"
    )
    has_match = (doc_ids[match_idx] == source_ids[local_idx]) & (
        starts[match_idx] == source_starts[local_idx]
    )
    for column in (source_ids, source_starts):
        column[local_idx[has_match]] = column[match_idx[has_match]]

    doc_ids, source_ids, *other_columns = _collapse_into_runs(
        *(c[order] for c in (doc_ids, source_ids, starts, source_starts))
    )
    columns = [
        doc_ids,
        source_ids,
        *(column.astype(np.int32) for column in other_columns),
    ]
    return pa.table(columns, _RUN_SCHEMA.split()[::2])


def _first_occurrence_indices(seeds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the index of each seed's lowest-ranked occurrence. Equal seeds must differ in rank."""
    order = np.argsort(seeds)
    sizes = np.diff(arrays.find_run_offsets(seeds[order]))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    min_ranks = np.minimum.reduceat(ranks[order], arrays.lengths_to_offsets(sizes)[:-1])
    first_idx = np.arange(len(seeds))
    first_idx[order] = np.repeat(
        order[ranks[order] == np.repeat(min_ranks, sizes)], sizes
    )
    return first_idx


def _build_packets(
    bucket_ids: np.ndarray,
    chunk_ids: np.ndarray,
    positions: Sequence[np.ndarray],
    seeds: np.ndarray | None = None,
) -> pa.Table:
    """Encode consecutive entries with the same bucket and chunk as one packet row.

    The first column of ``positions`` must hold ascending document IDs, which are delta-encoded.
    """
    offsets = arrays.find_run_offsets(bucket_ids, chunk_ids)
    packet_starts, (doc_ids, *other_columns) = offsets[:-1], positions
    deltas = np.diff(doc_ids, prepend=0)
    deltas[packet_starts] = doc_ids[packet_starts]
    data, byte_offsets = arrays.to_varints(
        np.column_stack([deltas, *other_columns]).ravel()
    )
    hashes = batches.to_binary_column(
        *((doc_ids[:0], 0 * offsets) if seeds is None else (seeds, offsets))
    )
    encoded_positions = batches.to_binary_column(
        data, byte_offsets[offsets * len(positions)]
    )
    columns = [
        bucket_ids[packet_starts],
        chunk_ids[packet_starts],
        hashes,
        np.diff(offsets),
        encoded_positions,
    ]
    return pa.table(columns, _PACKET_SCHEMA.split()[::2])


def _places(packets: pa.Table, num_columns: int) -> list[np.ndarray]:
    """Decode the packets' ``places`` payload into ``num_columns`` arrays."""
    if not packets.num_rows:
        return [np.zeros(0, np.int64)] * num_columns
    data, _ = batches.get_byte_buffers(packets["places"].combine_chunks())
    deltas, *other_columns = arrays.from_varints(data).reshape(-1, num_columns).T
    sizes = packets["size"].to_numpy()
    prefix_sums = np.cumsum(deltas)
    packet_starts = arrays.lengths_to_offsets(sizes)[:-1]
    return [
        prefix_sums
        - np.repeat(prefix_sums[packet_starts] - deltas[packet_starts], sizes),
        *other_columns,
    ]
