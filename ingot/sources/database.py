"""Database source for tables that Spark reads directly, such as a Parquet export."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ingot.errors import SourceError
from ingot.plans.definition import SQL_IDENTIFIER
from ingot.plans.run import Run
from ingot.plans.statements import as_subquery, sql_literal


@dataclass(frozen=True)
class SparkTables:
    """Reads a definition's table or runs its Spark SQL query. Table names are case-insensitive."""

    tables: Mapping[str, DataFrame]

    def extract(self, run: Run) -> DataFrame:
        if run.definition.query:
            return self._query(run)
        table_name = run.definition.extraction["table_name"]
        if (table := self.tables.get(table_name)) is not None:
            return table
        if resolved_name := self._names().get(table_name.lower()):
            return self.tables[resolved_name]
        raise SourceError(f"The table {table_name} does not exist")

    def _names(self) -> dict[str, str]:
        return {name.lower(): name for name in self.tables}

    def _query(self, run: Run) -> DataFrame:
        """Run the query with its tables bound as CTEs to avoid leaking temporary views."""
        query = run.definition.query
        table_names = self._names()
        if schema := run.definition.extraction.get("schema_name"):
            query = re.sub(
                rf"(?i)\b(from|join)(\s+){re.escape(schema)}\.", r"\1\2", query
            )
        subquery = as_subquery(query, sql_literal(run.lower_bound, "spark"))
        referenced_tables = sorted(
            table_names.keys() & set(re.findall(SQL_IDENTIFIER, query.lower()))
        )
        if not referenced_tables:
            return run.spark.sql(f"SELECT * FROM {subquery}")
        bindings = {
            f"table{i}": self.tables[table_names[name]]
            for i, name in enumerate(referenced_tables)
        }
        ctes = [
            f"`{name}` AS (SELECT * FROM {{table{i}}})"
            for i, name in enumerate(referenced_tables)
        ]
        escaped_subquery = subquery.replace("{", "{{").replace("}", "}}")
        return run.spark.sql(
            f"WITH {', '.join(ctes)} SELECT * FROM {escaped_subquery}", **bindings
        )
