"""The base class for file sources, and a source for files stored in a drop zone table.

In addition to ``file_type`` and ``path``, a definition's extraction config may set an
``expected_file_pattern`` for file names, ``Dialect`` options, the ``record_element`` for XML files
and the ``sheet_name`` for workbooks. Invalid files are listed in the run's ``rejected_files``
report and do not block the remaining files.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, map_keys, nullif, nvl, size

from ingot.errors import SchemaError
from ingot.functions.names import file_name
from ingot.plans.run import Run
from ingot.plans.schema import discovered_rows
from ingot.plans.settings import build_dataclass, require, require_one_of
from ingot.quality.profile import with_inferred_types
from ingot.session import checkpoint, run_concurrently
from ingot.sources import contents, delimited
from ingot.sources.contents import FILE_COLUMNS, RECORD_NUMBER
from ingot.sources.delimited import Dialect
from ingot.sources.line_formats import fixed_width, parse_json_lines
from ingot.sources.spreadsheets import sheet_rows
from ingot.sources.xml_files import parse_xml_records

FILE_TYPES = ("csv", "delimited", "fixed_width", "json", "xml", "excel")
REJECTED_FILES = "rejected_files"
_FILE_MODIFIED_COLUMN = ("source_file_modified_timestamp", "timestamp")


def get_dialect(extraction: Mapping[str, Any]) -> Dialect:
    """Build a ``Dialect`` from the extraction config."""
    return build_dataclass(Dialect, extraction, "extraction")


@dataclass(frozen=True, kw_only=True)
class FileSource(ABC):
    """Base class that parses all supported file types from DataFrames provided by a subclass.

    Files modified before ``since`` are skipped without being opened.
    """

    since: datetime | None = None

    @abstractmethod
    def whole_files(
        self, spark: SparkSession, extraction: Mapping[str, Any]
    ) -> DataFrame:
        """Return one row per file, in the schema that ``ingot.sources.contents`` expects."""

    @abstractmethod
    def lines(self, run: Run, dialect: Dialect) -> DataFrame:
        """Return one row per line, with its text in ``_line``."""

    @abstractmethod
    def headed(self, run: Run, dialect: Dialect) -> DataFrame:
        """Return one row per delimited file, with its ``_header``."""

    @abstractmethod
    def records(
        self, run: Run, dialect: Dialect, files_df: DataFrame, num_columns: int
    ) -> DataFrame:
        """Return each record's ``_values`` for ``headed`` files of up to ``num_columns`` columns."""

    def extract(self, run: Run) -> DataFrame:
        """Read the records of all valid files as text, with source file metadata."""
        watermark = run.definition.watermark
        uses_modified_time = (
            watermark
            and (watermark.column, watermark.value_type) == _FILE_MODIFIED_COLUMN
        )
        source = replace(self, since=run.lower_bound) if uses_modified_time else self
        return source._read(run)

    def _read(self, run: Run) -> DataFrame:
        extraction = run.definition.extraction
        columns = run.definition.columns
        file_type = str(extraction["file_type"]).lower()
        require_one_of(file_type, FILE_TYPES, "file_type")
        dialect = get_dialect(extraction)
        if file_type == "fixed_width":
            return fixed_width(self.lines(run, dialect), columns)
        if file_type == "json":
            return parse_json_lines(self.lines(run, dialect), columns)
        if file_type == "xml":
            return self._xml(run, dialect)
        df = (self._workbooks if file_type == "excel" else self._delimited)(
            run, dialect
        )
        if not run.definition.schema_policy.infer_types:
            return df
        typed_cols = {
            *FILE_COLUMNS,
            RECORD_NUMBER,
            *(n for c in columns for n in c.source_names),
        }
        return with_inferred_types(
            df, [name for name in df.columns if name not in typed_cols]
        )

    def _delimited(self, run: Run, dialect: Dialect) -> DataFrame:
        files_df = self.headed(run, dialect)
        if dialect.header:
            files_df, names = _validate_headers(run, files_df)
            files_df = delimited.locate(files_df, names)
        else:
            names = [column.name for column in run.definition.columns] or [
                str(i)
                for i in range(files_df.agg(F.max(size("_header"))).first()[0] or 0)
            ]
        df = delimited.values_to_columns(
            self.records(run, dialect, files_df, len(names)), names
        )
        return df.withColumnRenamed("_record_no", RECORD_NUMBER)

    def _xml(self, run: Run, dialect: Dialect) -> DataFrame:
        extraction = run.definition.extraction
        require(extraction, ["record_element"], "An XML source")
        texts_df = contents.texts(
            self.whole_files(run.spark, extraction), dialect.encoding
        )
        df, rejected_df = parse_xml_records(
            texts_df, extraction["record_element"], run.definition.columns
        )
        run.report(REJECTED_FILES, rejected_df)
        return df

    def _workbooks(self, run: Run, dialect: Dialect) -> DataFrame:
        """Read workbooks, checkpointing the cells so that each file is parsed only once.

        The checkpoint is skipped if any column is masked, as it would store values in plaintext.
        """
        sheet = run.definition.extraction.get("sheet_name")
        files_df = self.whole_files(run.spark, run.definition.extraction)
        df = sheet_rows(files_df, str(sheet) if sheet else 1)
        if not any(column.masked for column in run.definition.columns):
            df = checkpoint(df)
        with_header_df = df.withColumn("_header", map_keys("cells"))
        df, names = _validate_headers(run, with_header_df, unreadable=col("problem"))
        values = [dialect.present(col("cells")[name]).alias(name) for name in names]
        return df.select(*FILE_COLUMNS, col("row_no").alias(RECORD_NUMBER), *values)


@dataclass(frozen=True)
class DropZone(FileSource):
    """Source for files stored in a table, each with its own header, delimiter and encoding.

    ``path`` is a wildcard pattern for ``file_path``, and ``feed`` filters on the ``feed`` column.
    """

    files: DataFrame

    def select(self, extraction: Mapping[str, Any]) -> DataFrame:
        """Return the files that match the extraction config."""
        files_df = (
            self.files.where(col("modified_at") >= self.since)
            if self.since
            else self.files
        )
        if feed := extraction.get("feed"):
            files_df = files_df.where(col("feed") == feed)
        if pattern := extraction.get("expected_file_pattern"):
            files_df = files_df.where(
                contents.matches_wildcard(file_name("file_path"), pattern)
            )
        return files_df.where(
            contents.matches_wildcard("file_path", extraction["path"])
        )

    def texts(self, extraction: Mapping[str, Any]) -> DataFrame:
        """Decode the files that match the extraction config."""
        dialect = get_dialect(extraction)
        return contents.texts(
            self.select(extraction), dialect.encoding, dialect.delimiter
        )

    def whole_files(
        self, spark: SparkSession, extraction: Mapping[str, Any]
    ) -> DataFrame:
        return self.select(extraction)

    def lines(self, run: Run, dialect: Dialect) -> DataFrame:
        return contents.lines(self.texts(run.definition.extraction))

    def headed(self, run: Run, dialect: Dialect) -> DataFrame:
        return delimited.with_header(self.texts(run.definition.extraction), dialect)

    def records(
        self, run: Run, dialect: Dialect, files_df: DataFrame, num_columns: int
    ) -> DataFrame:
        return delimited.records(files_df, dialect)


def _validate_headers(
    run: Run, df: DataFrame, unreadable: Column | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the rows whose ``_header`` has all required columns, and the names in those headers.

    A full load fails if no file is valid. An incremental load does not, as its batch may be empty.
    """
    required = [column for column in run.definition.columns if column.required]
    missing_columns = nullif(delimited.missing_header_columns(required), lit(""))
    error_message = concat(lit("Lacks the required column "), missing_columns)
    checked_df = df.withColumn("_problem", nvl(lit(unreadable), error_message))

    valid_df = checked_df.where("_problem IS NULL").drop("_problem")
    headers_df = checkpoint(
        checked_df.select("source_file_path", "_header", "_problem").distinct()
    )
    rejected_df = headers_df.selectExpr(
        "source_file_path", "_problem AS problem"
    ).dropna()
    names_df = headers_df.where("_problem IS NULL").selectExpr("posexplode(_header)")
    positions_df = names_df.groupBy("col").agg(F.min("pos"))
    positions, report_df = run_concurrently(
        run.spark,
        [
            partial(discovered_rows, positions_df),
            partial(run.report, REJECTED_FILES, rejected_df),
        ],
    )
    names = [name for _, name in sorted((pos, name) for name, pos in positions)]
    if (
        not names
        and run.definition.load_strategy != "incremental"
        and (rejection := report_df.first())
    ):
        raise SchemaError(f"No file is usable. {rejection.problem}")
    return valid_df, names + [
        c.name for c in required if not set(c.source_names) & set(names)
    ]
