"""Profile columns to help choose keys, watermarks and data types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from ingot.functions.text import first_matching_label, quoted
from ingot.functions.values import parse

# A sketch with 2^15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15
# Candidate types for string columns, narrowest first.
INFERRED_TYPES = ("bigint", "float", "boolean", "date", "timestamp")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column.

    One pass builds a HyperLogLog sketch per column and task; only the sketches are shuffled.
    """
    column_stats = []
    for name in df.columns:
        column = quoted(name)
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        count_exprs = (
            "count(*) AS total_rows",
            f"count_if({column} IS NULL) AS null_rows",
            f"hll_sketch_estimate({sketch}) AS approx_distinct",
        )
        column_stats.append(
            struct(lit(name).alias("column_name"), *map(expr, count_exprs))
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def infer_types(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that parses every non-null ``text`` value in each group.

    Rows where ``is_value`` is false are placeholders that only keep their group in the output.
    """
    parse_counts = [
        count(parse("text", name)).alias(f"as_{name}") for name in INFERRED_TYPES
    ]
    counts_df = cells_df.groupBy(*keys).agg(
        expr("count(text) AS present_values"),
        expr("count_if(is_value AND text IS NULL) AS missing_values"),
        *parse_counts,
    )
    inferred_type = first_matching_label(
        {t: f"present_values > 0 AND as_{t} = present_values" for t in INFERRED_TYPES},
        "string",
    )
    return counts_df.select(
        *keys, inferred_type.alias("inferred_type"), "present_values", "missing_values"
    )


def with_inferred_types(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the type inferred from all its values."""
    if not string_cols:
        return df
    cells_df = df.unpivot(
        [], [quoted(name) for name in string_cols], "column_name", "text"
    )
    inferred_df = infer_types(
        cells_df.withColumn("is_value", lit(True)), ["column_name"]
    )
    types = inferred_df.select("column_name", "inferred_type").collect()
    return df.withColumns(
        {name: parse(quoted(name), type_name) for name, type_name in types}
    )
