"""Evaluate a run's data quality checks before its rows are published."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, lit

from ingot.errors import QualityError, SchemaError
from ingot.functions.masking import KEY_PRESERVING_POLICIES, matches_mask_format
from ingot.functions.text import quoted
from ingot.operators.keyed import union_by_name
from ingot.plans.definition import Definition
from ingot.plans.schema import RunSchema
from ingot.plans.storage import Storage
from ingot.quality.checks import ROW_KINDS, SET_KINDS, Check, require_decidable
from ingot.quality.leaks import leak_position
from ingot.quality.rules import failed_rows, count_set_failures
from ingot.store.bronze import METADATA_COLUMNS

_DURING_WRITE_KINDS = ("row_count", "no_leak", *ROW_KINDS)
_POST_WRITE_KINDS = ("count_match", "column_match", "mask_form", *SET_KINDS)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. ``failed_rows`` and ``passed`` are None if it is inconclusive."""

    check_name: str
    severity: str
    failed_rows: int | None
    total_rows: int
    passed: bool | None


def require_passed(results: Iterable[CheckResult]) -> None:
    """Raise ``QualityError`` if any error-severity check failed."""
    errors = [
        result
        for result in results
        if result.severity == "error" and result.passed is False
    ]
    if errors:
        failures = ", ".join(
            f"{result.check_name} ({result.failed_rows})" for result in errors
        )
        raise QualityError(f"Failed quality checks: {failures}")


class QualityGate:
    """A definition's checks, bound to a run's schema. All error-severity checks must resolve.

    Row-level checks run on the unmasked rows during the write. The others read the written
    files, and only re-read the source when masking a column would change the result.
    """

    def __init__(
        self,
        definition: Definition,
        schema: RunSchema,
        storage: Storage,
        now: datetime,
        parents: Mapping[str, DataFrame],
    ) -> None:
        self._schema = schema
        self._storage = storage
        self._now = now
        self._parents = parents
        self._checks = [self._bind(check) for check in definition.checks]
        require_decidable(self._checks)

    @property
    def reads_back(self) -> bool:
        """Whether ``results`` needs the written rows for post-write checks."""
        return bool(self._of_kinds(_POST_WRITE_KINDS))

    def measures(self) -> list[Column]:
        """Return the aggregate metrics to observe on the conformed rows."""
        failure_counts = [
            self._measure(check).alias(f"failed {check.name}")
            for check in self._of_kinds(_DURING_WRITE_KINDS)
        ]
        return [expr("count(1) AS total_rows"), *failure_counts]

    def results(
        self,
        metrics: Mapping[str, int],
        unmasked_df: DataFrame,
        written_df: DataFrame | None,
    ) -> tuple[CheckResult, ...]:
        """Return the result of every check, given the observed metrics."""
        total_rows = metrics["total_rows"]
        failure_counts = {
            c.name: metrics[f"failed {c.name}"]
            for c in self._of_kinds(_DURING_WRITE_KINDS)
        }
        kms_failures = {"sse_kms": 0, "none": 1}.get(self._storage.encryption.mode)
        failure_counts |= {
            check.name: kms_failures for check in self._of_kinds(("kms",))
        }
        if self.reads_back:
            counts_df = union_by_name(
                self._count_after(check, unmasked_df, written_df, total_rows)
                for check in self._of_kinds(_POST_WRITE_KINDS)
            )
            failure_counts |= dict(
                counts_df.select("check_name", "failed_rows").collect()
            )
        outcomes = ((check, failure_counts.get(check.name)) for check in self._checks)
        return tuple(
            CheckResult(
                check.name, check.severity, n, total_rows, None if n is None else n == 0
            )
            for check, n in outcomes
        )

    def _bind(self, check: Check) -> Check:
        """Resolve target column names, dropping inferred columns or a parent that the run lacks."""
        resolved_cols = [self._schema.find(name) for name in check.columns]
        if not all(resolved_cols) and not check.guessed:
            raise SchemaError(
                f"The check {check.name} names a column that the source lacks"
            )
        return replace(
            check,
            columns=tuple(column.name for column in resolved_cols if column),
            parent=(
                check.parent if check.parent and check.parent in self._parents else None
            ),
        )

    def _of_kinds(self, kinds: tuple[str, ...]) -> list[Check]:
        return [
            check for check in self._checks if check.kind in kinds and check.decidable
        ]

    def _measure(self, check: Check) -> Column:
        if check.kind != "no_leak":
            return failed_rows(check, self._now)
        columns = self._schema.columns
        unmasked_cols = [
            quoted(c.name)
            for c in columns
            if c.mask_policy == "none" and c.type == "string"
        ]
        sensitive_cols = [
            col(quoted(c.name)).cast("string")
            for c in columns
            if c.mask_policy != "none"
        ]
        unmasked_text = concat_ws("\n", *unmasked_cols)
        return count_if(
            _any(leak_position(value, unmasked_text) > 0 for value in sensitive_cols)
        )

    def _count_after(
        self,
        check: Check,
        unmasked_df: DataFrame,
        written_df: DataFrame,
        total_rows: int,
    ) -> DataFrame:
        columns = [
            c
            for c in self._schema.columns
            if not check.columns or c.name in check.columns
        ]
        if check.kind in SET_KINDS:
            safe_policies = (
                ("none",) if check.kind == "foreign_key" else KEY_PRESERVING_POLICIES
            )
            keys_preserved = all(
                column.mask_policy in safe_policies for column in columns
            )
            return count_set_failures(
                written_df if keys_preserved else unmasked_df, check, self._parents
            )
        if check.kind == "count_match":
            failure_count = F.abs(count("*") - total_rows)
        elif check.kind == "column_match":
            column_count = len(set(written_df.columns) - set(METADATA_COLUMNS))
            failure_count = lit(
                abs(
                    column_count - (check.expected_columns or self._schema.source_width)
                )
            )
        else:
            names = check.columns or [
                c.name for c in columns if c.mask_policy == check.policy
            ]
            failure_count = count_if(
                _any(~matches_mask_format(quoted(name), check.policy) for name in names)
            )
        return written_df.agg(failure_count.alias("failed_rows")).withColumn(
            "check_name", lit(check.name)
        )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
