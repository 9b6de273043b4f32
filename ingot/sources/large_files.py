"""Line-based parsing of delimited files that are too large to load into a single row.

``ingot.sources.delimited`` defines how files are parsed into records and fields. Spark's CSV
reader is faster and splits a file across tasks, but gives the same result only for *regular*
files, where every line is one record of unambiguous fields. For all other files, this module
reassembles records from lines so that they can be parsed in the same way as small files.

``lines_df`` contains the ``FILE_COLUMNS``, the ``_line`` without its line feed, its length in
``_bytes``, and its position in ``_place``: the start offset of its file block and an ID that
increases monotonically within the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    endswith,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from ingot.sources.contents import FILE_COLUMNS
from ingot.sources.delimited import Dialect

_BYTE_ORDER_MARK_BYTES = 3


def summarize_files(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each file's ``_regular`` flag and its first non-empty line as ``_text``."""
    line = _strip_carriage_return("_line")
    non_empty_position = when(line != "", col("_place"))
    files_df = lines_df.groupBy(*FILE_COLUMNS).agg(
        min_by(struct(line.alias("line"), "_place.block"), non_empty_position).alias(
            "first"
        ),
        max_by(endswith("_line", lit("\r")), "_place").alias("last_has_return"),
        expr("sum(_bytes + 1) AS bytes_with_line_feeds"),
        # collect_set makes Spark use hash aggregation; every() would make it sort the lines.
        array_min(collect_set(dialect.is_plain_record(line))).alias("plain"),
    )
    ends_with_line_feed = f"source_file_size_bytes - bytes_with_line_feeds IN (0, {_BYTE_ORDER_MARK_BYTES})"
    is_regular = f"plain AND first.block <=> 0 AND ({ends_with_line_feed} OR NOT last_has_return)"
    return files_df.selectExpr(
        *FILE_COLUMNS, "first.line AS _text", f"{is_regular} AS _regular"
    )


def assemble_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per record with its ``_text``, flagging each file's first as ``_is_first``.

    Each file block is sorted independently, and its quote state is tracked for both initial
    states: outside and inside a quoted field. Per-block summaries then determine the actual
    initial state and the record numbers.
    """
    block_keys = [*FILE_COLUMNS, "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("_place")
    flagged_df = lines_df.withColumns(
        {
            "block": col("_place.block"),
            "opens": dialect.ends_inside_quotes("_line"),
            "stays_open": dialect.ends_inside_quotes(
                concat(lit(dialect.quote_char), "_line")
            ),
        }
    ).withColumn(
        "place", struct("block", row_number().over(block_window).alias("line"))
    )
    quote_state_df = _propagate_quote_state(flagged_df, block_window, "place")
    line_feed = when(expr("place < last_place OR ends_with_line_feed"), "\n").otherwise(
        ""
    )
    ends_record = expr("int(NOT if(begins_open, stays_open, opens))")
    return (
        quote_state_df.join(_compute_block_context(quote_state_df, dialect), block_keys)
        .withColumns(
            {
                "_line": concat("_line", line_feed),
                "record": col("records_before")
                + F.sum(ends_record).over(_cumulative_window(block_window))
                - ends_record,
                # An unclosed quote is treated as literal text and does not merge lines.
                "alone": expr("if(place <= last_closing, NULL, place)"),
                "is_first": expr("place = first_place"),
            }
        )
        .groupBy(*FILE_COLUMNS, "record", "alone")
        .agg(expr("sort_array(collect_list(struct(place, _line, is_first))) AS lines"))
        .withColumn("_is_first", expr("lines[0].is_first"))
        .selectExpr(*FILE_COLUMNS, "_is_first", "concat_ws('', lines._line) AS _text")
        .where(~col("_text").isin("", "\n", "\r\n"))
    )


def _compute_block_context(quote_state_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute the initial quote state, record offset and file-level context of each ``block``."""
    position = col("place")
    file_window = Window.partitionBy(*FILE_COLUMNS)
    ordered_window = file_window.orderBy("block")
    blocks_df = quote_state_df.groupBy(*FILE_COLUMNS, "block").agg(
        max_by("opens", position).alias("opens"),
        max_by("stays_open", position).alias("stays_open"),
        count_if(~col("opens")).alias("records"),
        count_if(~col("stays_open")).alias("records_if_open"),
        expr("sum(_bytes + 1) AS bytes"),
        F.min(when(~col("_line").isin("", "\r"), position)).alias("filled"),
        F.max(when(dialect.closes_quotes("_line"), position)).alias("closing"),
        F.max(position).alias("last"),
    )
    record_count = expr("if(begins_open, records_if_open, records)")
    unaccounted_bytes = col("source_file_size_bytes") - F.sum("bytes").over(file_window)
    last_position = F.max("last").over(file_window)
    return (
        _propagate_quote_state(blocks_df, ordered_window, "block")
        .withColumn("begins_open", lag("opens", default=False).over(ordered_window))
        .select(
            *FILE_COLUMNS,
            "block",
            "begins_open",
            (
                F.sum(record_count).over(_cumulative_window(ordered_window))
                - record_count
            ).alias("records_before"),
            coalesce(F.min("filled").over(file_window), last_position).alias(
                "first_place"
            ),
            last_position.alias("last_place"),
            F.max("closing").over(file_window).alias("last_closing"),
            unaccounted_bytes.isin(0, _BYTE_ORDER_MARK_BYTES).alias(
                "ends_with_line_feed"
            ),
        )
    )


def _propagate_quote_state(
    segments_df: DataFrame, ordered_window: WindowSpec, order_col: str
) -> DataFrame:
    """Replace each segment's ``opens`` and ``stays_open`` flags with their cumulative values.

    Whether a segment (a line or block) ends inside a quoted field is a function of whether it
    started inside one, so each segment either resets, preserves or toggles the quote state. The
    cumulative state is that of the latest reset with all subsequent toggles applied.
    """
    running_window = _cumulative_window(ordered_window)
    reset_state_sql = f"if(opens = stays_open, struct({order_col}, int(opens) + flips AS state), NULL)"
    return (
        segments_df.withColumn(
            "flips", count_if(expr("opens AND NOT stays_open")).over(running_window)
        )
        .withColumn("fixed", F.max(expr(reset_state_sql)).over(running_window))
        .withColumn("opens", expr("(nvl(fixed.state, 0) + flips) % 2 = 1"))
        .withColumn("stays_open", expr("(nvl(fixed.state, 1) + flips) % 2 = 1"))
    )


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, 0)


def _strip_carriage_return(line_col: str) -> Column:
    return expr(
        rf"if(endswith({line_col}, '\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    )
