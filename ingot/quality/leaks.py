"""Detect raw values of masked columns that leak into unmasked text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import instr, isnotnull, length, when

from ingot.functions.text import trim

# Shorter values match free text by chance, causing false positives.
MIN_LEAK_LENGTH = 6


def leak_position(sensitive_col: Column | str, text_col: Column | str) -> Column:
    """Return the trimmed value's first 1-based position in the text, or 0 or null if no leak."""
    value = trim(sensitive_col)
    return when(length(value) >= MIN_LEAK_LENGTH, instr(text_col, value))


def leaks(
    df: DataFrame, id_cols: Sequence[str], sensitive_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return one row per input row and leaked ``column_name``, with its ``first_position``.

    The leaked value itself is not returned.
    """
    positions = [leak_position(name, text_col).alias(name) for name in sensitive_cols]
    return (
        df.where(isnotnull(text_col))
        .select(*id_cols, *positions)
        .unpivot(list(id_cols), list(sensitive_cols), "column_name", "first_position")
        .where("first_position > 0")
    )
