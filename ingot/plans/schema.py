"""Runtime schema resolution: merging declared columns with the source schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ingot.errors import SchemaError
from ingot.functions.masking import mask
from ingot.functions.names import normal_name
from ingot.functions.text import quoted
from ingot.functions.values import SPARK_TYPES, convert, infer_declared_type, parse
from ingot.plans.definition import DeclaredColumn

# Exceeding this limit indicates that the source uses data values as column names.
MAX_COLUMNS = 10_000


def discovered_rows(one_per_column: DataFrame) -> list[Row]:
    """Collect one metadata row per source column, raising if there are over ``MAX_COLUMNS``."""
    rows = one_per_column.limit(MAX_COLUMNS + 1).collect()
    if len(rows) > MAX_COLUMNS:
        raise SchemaError(f"The source has more than {MAX_COLUMNS} different columns")
    return rows


def parse_columns(df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """Parse the given string columns into their declared types."""
    parsed_cols = {
        c.name: parse(quoted(c.name), c.type, c.time_formats) for c in columns
    }
    return df.withColumns(parsed_cols)


@dataclass(frozen=True)
class LandedColumn:
    """A target column resolved against the source schema.

    ``source`` is None if the source lacks the column. ``type`` is None to keep the source type.
    """

    name: str
    type: str | None
    source: StructField | None
    mask_policy: str = "none"
    time_formats: tuple[str, ...] = ()

    @property
    def spark_type(self) -> DataType:
        """The Spark type of the column before masking."""
        return SPARK_TYPES[self.type] if self.type else self.source.dataType

    def value(self) -> Column:
        """Return the source column converted to the target type."""
        if self.source is None:
            return lit(None).cast(self.spark_type)
        source_col = col(quoted(self.source.name))
        if self.source.dataType == StringType():
            return parse(source_col, self.type, self.time_formats)
        return convert(source_col, self.source.dataType, self.type)

    def typed(self) -> Column | str:
        """Return ``value`` aliased to the target name, or just the quoted name if unchanged."""
        source_name_and_type = self.source and (self.source.name, self.source.dataType)
        is_unchanged = source_name_and_type == (self.name, self.spark_type)
        return quoted(self.name) if is_unchanged else self.value().alias(self.name)

    def masked(self, token_key: str | None) -> Column:
        """Return the conformed column with its mask policy applied."""
        column = col(quoted(self.name))
        if self.mask_policy == "none":
            return column
        return mask(
            convert(column, self.spark_type, "string"), self.mask_policy, token_key
        )


class RunSchema:
    """Resolves declared columns against a source schema whose names are already normalized.

    Source columns keep their order and take their types from the source metadata. A declared
    column overrides the source column it maps to.
    """

    def __init__(self, source: StructType, declared: Sequence[DeclaredColumn]) -> None:
        fields = {field.name: field for field in source}
        overrides = []
        for column in declared:
            candidate_names = (*column.source_names, column.name)
            source_field = next(
                (fields[name] for name in candidate_names if name in fields), None
            )
            if source_field is None and column.required:
                raise SchemaError(f"The source lacks the required column {column.name}")
            if source_field is not None or not column.optional:
                options = column.mask_policy, column.time_formats
                overrides.append(
                    LandedColumn(column.name, column.type, source_field, *options)
                )

        override_names = {column.name.lower() for column in overrides}
        self.columns: list[LandedColumn] = []
        for field in source:
            target_cols = [column for column in overrides if column.source is field]
            if not target_cols and field.name not in override_names:
                target_cols = [
                    LandedColumn(field.name, infer_declared_type(field.dataType), field)
                ]
            self.columns += target_cols
        self.columns += [column for column in overrides if column.source is None]
        self.source_width = len(source)

        mapped_names = {column.source.name for column in overrides if column.source}
        masked_names = {
            _compact_name(n) for c in declared if c.masked for n in c.source_names
        }
        if conflicts := [
            n
            for n in fields
            if n not in mapped_names and _compact_name(n) in masked_names
        ]:
            raise SchemaError(
                f"The column {conflicts[0]} is named like a masked one, but has no mask"
            )

    @property
    def applies_masks(self) -> bool:
        """Whether any column present in the source has a mask policy."""
        return any(
            column.source and column.mask_policy != "none" for column in self.columns
        )

    def find(self, name: str) -> LandedColumn | None:
        """Look up a column by target or source name, trying exact and then normalized matches."""
        for normalize in (str, normal_name, _compact_name):
            by_source = {normalize(c.source.name): c for c in self.columns if c.source}
            by_target = {normalize(column.name): column for column in self.columns}
            if match := (by_source | by_target).get(normalize(name)):
                return match
        return None

    def require(self, name: str) -> LandedColumn:
        """Look up a column like ``find``, raising ``SchemaError`` if the source lacks it."""
        column = self.find(name)
        if column is None or column.source is None:
            raise SchemaError(f"The source has no column {name}")
        return column

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast source columns to the target schema in a single projection."""
        return df.select(*(column.typed() for column in self.columns))

    def mask(self, df: DataFrame, token_key: str | None) -> DataFrame:
        """Apply all mask policies to a conformed DataFrame."""
        masked_cols = {
            c.name: c.masked(token_key) for c in self.columns if c.mask_policy != "none"
        }
        return df.withColumns(masked_cols) if masked_cols else df


def _compact_name(name: str) -> str:
    return normal_name(name).replace("_", "")
