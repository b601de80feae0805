"""Data-quality checks as DataFrames.

Row checks on one table (not NULL, accepted values, range, text length) are fused into a
single aggregate of conditional counts, so a table is scanned once however many checks it
has. Key checks group by the key; relationship checks are anti-joins. NULL passes every
value check except not-NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.labels import NULL_TOKEN


@dataclass(frozen=True)
class RowCheck:
    """A check that judges each row on its own."""

    name: str
    column: str
    failing: Column  # true for a failing row
    severity: str = "error"
    max_length: int | None = None


def not_null(column: str, severity: str = "error") -> RowCheck:
    return RowCheck("not_null", column, F.col(column).isNull(), severity)


def accepted_values(column: str, values: Sequence, severity: str = "error") -> RowCheck:
    c = F.col(column)
    return RowCheck("accepted_values", column, c.isNotNull() & ~c.isin(list(values)), severity)


def between(column: str, lo, hi, severity: str = "error") -> RowCheck:
    c = F.col(column)
    return RowCheck("between", column, c.isNotNull() & ~c.between(lo, hi), severity)


def max_length(column: str, limit: int, severity: str = "error") -> RowCheck:
    """Text longer than ``limit`` Unicode characters fails; NULL passes."""
    c = F.col(column)
    return RowCheck("max_length", column, c.isNotNull() & (F.char_length(c) > limit), severity, limit)


def run_row_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """One row per check: ``check_name``, ``column_name``, ``severity``, ``max_length``, ``failing_rows``.

    All checks are evaluated in one aggregate over ``df``.
    """
    counts = df.agg(*[F.count_if(c.failing).alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(c.column).alias("column_name"),
                F.lit(c.severity).alias("severity"),
                F.lit(c.max_length).cast("int").alias("max_length"),
                F.col(f"c{i}").cast("bigint").alias("failing_rows"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))


def key_text(cols: Sequence[str]) -> Column:
    """Key parts as text joined by ``|``; NULL parts written ``_null_``, dates as yyyy-MM-dd."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once (NULL parts equal): ``key_value``, ``occurrences``."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return grouped.where(F.col("occurrences") > 1).select(
        key_text(keys).alias("key_value"), F.col("occurrences").cast("bigint")
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row (exact match)."""
    parents = parent.select(F.col(key).alias("_parent_key")).distinct()
    present = child.where(F.col(column).isNotNull())
    return present.join(parents, present[column] == parents["_parent_key"], "left_anti")


def date_gaps(df: DataFrame, column: str) -> DataFrame:
    """Neighbouring dates not exactly one day apart.

    Returns ``gap_starts_after``, ``gap_ends_before``, ``days_between`` and ``missing_days``
    (a repeated day shows as -1 missing). A date spine is bounded by its range, so ordering
    it in one partition is cheap.
    """
    w = Window.orderBy(column)
    nxt = df.select(F.col(column).alias("gap_starts_after"), F.lead(column).over(w).alias("gap_ends_before"))
    nxt = nxt.where(F.col("gap_ends_before").isNotNull())
    nxt = nxt.withColumn("days_between", F.datediff("gap_ends_before", "gap_starts_after"))
    return nxt.where(F.col("days_between") != 1).withColumn("missing_days", F.col("days_between") - 1)
