"""Expand column values into rows with a Python function, for formats that Spark cannot read."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 16_384


def flat_map_column(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Iterable[tuple]],
    schema_ddl: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Replace ``column`` with the tuples that ``func`` yields for its value, one row per tuple.

    ``schema_ddl`` is the schema of the tuples. Output is streamed in fixed-size Arrow batches, so
    memory use stays bounded even if one value yields millions of rows.
    """
    new_schema = StructType.fromDDL(schema_ddl)
    arrow_types = to_arrow_schema(new_schema).types

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([column])
            values = enumerate(batch[column])
            output_rows = (
                (index, *row) for index, value in values for row in func(value.as_py())
            )
            for chunk in batched(output_rows, rows_per_batch):
                source_indices, *columns = zip(*chunk, strict=True)
                replicated = passthrough.take(pa.array(source_indices, pa.int32()))
                new_arrays = map(_to_arrow_array, columns, arrow_types)
                yield pa.record_batch(
                    [*replicated.columns, *new_arrays],
                    [*replicated.schema.names, *new_schema.names],
                )

    return df.mapInArrow(
        expand_batches, StructType([*df.drop(column).schema, *new_schema])
    )


def _to_arrow_array(values: tuple, arrow_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, arrow_type)
    except UnicodeEncodeError:
        return pa.array(_replace_lone_surrogates(values), arrow_type)


def _replace_lone_surrogates(value: Any) -> Any:
    """Recursively replace lone surrogates, which JSON and YAML escapes can produce, with ``?``."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    if isinstance(value, dict):
        return {
            _replace_lone_surrogates(key): _replace_lone_surrogates(item)
            for key, item in value.items()
        }
    return (
        type(value)(map(_replace_lone_surrogates, value))
        if isinstance(value, list | tuple)
        else value
    )
