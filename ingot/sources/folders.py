"""Read source files from a file system."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
)

from ingot.operators.keyed import union_by_name
from ingot.plans.run import Run
from ingot.sources import contents, delimited, large_files
from ingot.sources.contents import FILE_COLUMNS
from ingot.sources.delimited import Dialect
from ingot.sources.files import FileSource
from ingot.store.files import resolve_path

# Broadcast the layouts of up to this many files (about 100 MB) when joining them to records.
MAX_BROADCAST_FILES = 200_000
_PATH = "_metadata.file_path"
_SIZE = "_metadata.file_size"
_MODIFIED = "_metadata.file_modification_time"


@dataclass(frozen=True)
class FileFolder(FileSource):
    """Source for the file, directory or glob at ``path``, absolute or relative to ``base_dir``.

    Fixed-width and JSON files are split across tasks. Delimited files are read whole up to
    ``large_file_bytes`` and line by line above that size, producing the same rows either way. XML
    files and workbooks are always read whole.
    """

    base_dir: str = ""
    large_file_bytes: int = 16 << 20

    def whole_files(
        self, spark: SparkSession, extraction: Mapping[str, Any]
    ) -> DataFrame:
        files_df = self._load(spark.read.format("binaryFile"), extraction)
        return files_df.selectExpr(
            "path AS file_path",
            "modificationTime AS modified_at",
            "content AS file_content",
        )

    def lines(self, run: Run, dialect: Dialect) -> DataFrame:
        line = regexp_replace(_decode_value(dialect), r"\r\z", "").alias("_line")
        return self._text(run, lineSep="\n").select(*_file_metadata_columns(), line)

    def headed(self, run: Run, dialect: Dialect) -> DataFrame:
        """Return each file's ``_header`` and ``_regular`` flag, which is null for small files."""
        lines_df = self._large_lines(run, dialect, col(_SIZE) > self.large_file_bytes)
        text_dfs = self._small_texts(run, dialect), large_files.summarize_files(
            lines_df, dialect
        )
        files_df = run.report(
            "file_headers", _parse_headers(union_by_name(text_dfs), dialect)
        )
        if irregular_paths := _sample_paths(files_df.where("NOT _regular")):
            first_records_df = self._pieced_records(
                run, dialect, irregular_paths
            ).where("_is_first")
            reparsed_df = _parse_headers(
                first_records_df.withColumn("_regular", lit(False)), dialect
            )
            headers_df = reparsed_df.unionByName(
                files_df.where("_regular IS NOT FALSE")
            )
            return run.report("file_headers", headers_df)
        return files_df

    def records(
        self, run: Run, dialect: Dialect, files_df: DataFrame, num_columns: int
    ) -> DataFrame:
        file_counts = dict(files_df.groupBy("_regular").count().collect())
        record_dfs = [_parse_records(self._small_texts(run, dialect), dialect)]
        irregular_paths = (
            _sample_paths(files_df.where("NOT _regular"))
            if False in file_counts
            else []
        )
        if irregular_paths:
            assembled_df = self._pieced_records(run, dialect, irregular_paths)
            data_df = (
                assembled_df.where("NOT _is_first") if dialect.header else assembled_df
            )
            record_dfs.append(_parse_records(data_df, replace(dialect, header=False)))
        if True in file_counts:
            is_regular = (col(_SIZE) > self.large_file_bytes) & ~col(_PATH).isin(
                irregular_paths
            )
            record_dfs.append(
                self._split_records(run, dialect, num_columns, is_regular)
            )
        layouts_df = files_df.drop("_regular", "_header")
        if sum(file_counts.values()) <= MAX_BROADCAST_FILES:
            layouts_df = broadcast(layouts_df)
        # The inner join also excludes files that arrived after the headers were read.
        return union_by_name(record_dfs).join(layouts_df, "source_file_path")

    def _small_texts(self, run: Run, dialect: Dialect) -> DataFrame:
        small_files_df = self._text(run, wholetext=True).where(
            col(_SIZE) <= self.large_file_bytes
        )
        return small_files_df.select(
            *_file_metadata_columns(), _decode_value(dialect).alias("_text")
        )

    def _large_lines(
        self, run: Run, dialect: Dialect, file_filter: Column
    ) -> DataFrame:
        # The reader strips the file's BOM. A BOM at the start of a later line is kept as data.
        line = contents.decode("X'EFBBBF' || binary(value)", lit(_is_latin_1(dialect)))
        position_sql = "struct(_metadata.file_block_start AS block, monotonically_increasing_id()) _place"
        line_cols = (
            line.alias("_line"),
            octet_length("value").alias("_bytes"),
            expr(position_sql),
        )
        return (
            self._text(run, lineSep="\n")
            .where(file_filter)
            .select(*_file_metadata_columns(), *line_cols)
        )

    def _pieced_records(
        self, run: Run, dialect: Dialect, paths: list[str]
    ) -> DataFrame:
        lines_df = self._large_lines(run, dialect, col(_PATH).isin(paths))
        return large_files.assemble_records(lines_df, dialect)

    def _split_records(
        self, run: Run, dialect: Dialect, num_columns: int, file_filter: Column
    ) -> DataFrame:
        field_names = [f"field_{i}" for i in range(max(num_columns, 1))]
        reader = run.spark.read.format("csv").options(
            sep=dialect.delimiter,
            header=dialect.header,
            encoding="ISO-8859-1" if _is_latin_1(dialect) else "UTF-8",
            quote=dialect.quote_char,
            escape=dialect.escape,
        )
        schema = ", ".join(f"{name} string" for name in field_names)
        values = array(*(dialect.present(col(name)) for name in field_names))
        df = self._load(reader.schema(schema), run.definition.extraction).where(
            file_filter
        )
        return df.select(col(_PATH).alias("source_file_path"), values.alias("_values"))

    def _text(self, run: Run, **options: object) -> DataFrame:
        reader = run.spark.read.format("text").options(**options)
        return self._load(reader, run.definition.extraction)

    def _load(
        self, reader: DataFrameReader, extraction: Mapping[str, Any]
    ) -> DataFrame:
        df = reader.load(
            resolve_path(self.base_dir, str(extraction["path"])),
            recursiveFileLookup=True,
            pathGlobFilter=extraction.get("expected_file_pattern", "*"),
        )
        return df.where(col(_MODIFIED) >= self.since) if self.since else df


def _parse_headers(texts_df: DataFrame, dialect: Dialect) -> DataFrame:
    headers_df = delimited.with_header(_with_delimiter(texts_df, dialect), dialect)
    # Without a header, the first record may hold values to be masked, so keep only its field count.
    header_sql = (
        "_header" if dialect.header else "array_repeat('', size(_header)) AS _header"
    )
    return headers_df.selectExpr(*FILE_COLUMNS, header_sql, "_regular")


def _parse_records(texts_df: DataFrame, dialect: Dialect) -> DataFrame:
    records_df = delimited.records(_with_delimiter(texts_df, dialect), dialect)
    return records_df.select("source_file_path", "_values")


def _with_delimiter(texts_df: DataFrame, dialect: Dialect) -> DataFrame:
    return texts_df.withColumn("_delimiter", lit(dialect.delimiter))


def _sample_paths(files_df: DataFrame) -> list[str]:
    """Collect paths for file pruning. They are a subset of the listing Spark already holds."""
    return [path for (path,) in files_df.select("source_file_path").collect()]


def _file_metadata_columns() -> list[Column]:
    return contents.file_metadata_columns(_PATH, _SIZE, _MODIFIED)


def _decode_value(dialect: Dialect) -> Column:
    return contents.decode("binary(value)", lit(_is_latin_1(dialect)))


def _is_latin_1(dialect: Dialect) -> bool:
    return contents.normalize_encoding(dialect.encoding) == contents.LATIN_1
