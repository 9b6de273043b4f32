"""Helpers for applying a function to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingot.llm.arrays import lengths_to_offsets, owners, find_run_offsets

# Maps a record batch to its output columns, as arrays or lists.
BatchTransform = Callable[[pa.RecordBatch], Sequence]
# Splits or merges a partition's batches before they are passed to a transform.
Rebatcher = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Target size of a text slice, chosen so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: str, rebatch: Rebatcher = iter
) -> DataFrame:
    """Apply ``transform`` to each non-empty batch. It may return no columns to emit no rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batch for batch in batches if batch.num_rows):
            if len(columns := transform(batch)):
                arrays = [
                    pa.array(c, f.type)
                    for c, f in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to slices that hold at most ``SLICE_BYTES`` of ``text`` plus one row."""
    return map_batches(df, transform, schema, text_slices)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: BatchTransform,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to batches of complete groups, sorted by integer ``keys`` and ``order``.

    Small groups are processed together, whereas ``applyInArrow`` makes one call per group. The
    caller must bound the group size.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(
        sorted_df, transform, schema, lambda batches: whole_groups(batches, keys)
    )


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_ragged_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column. Null lists are treated as empty."""
    return column.flatten().to_numpy(zero_copy_only=False), _get_list_offsets(column)


def flatten_struct_lists(column: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    return owners(_get_list_offsets(column)), column.flatten().flatten()


def records(column: pa.Array) -> list[list[tuple]]:
    """Convert a list-of-structs column to lists of tuples. Null lists are treated as empty."""
    flattened = list(
        zip(*(field.to_pylist() for field in column.flatten().flatten()), strict=True)
    )
    return [
        flattened[start:end]
        for start, end in pairwise(_get_list_offsets(column).tolist())
    ]


def to_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column containing each row's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column without copying the bytes."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rows_to_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Transpose rows into the columns that a batch transform returns."""
    return list(zip(*rows, strict=True))


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of text for ``map_texts``."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(find_run_offsets(starts // SLICE_BYTES)):
            yield batch[start:end]


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``keys`` so no group spans batches, for ``map_groups``."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_group_start := find_run_offsets(*to_numpy_columns(buffered, *keys))[-2]:
            yield buffered[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered


def _get_list_offsets(column: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())
