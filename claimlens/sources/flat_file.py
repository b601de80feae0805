"""Reading yearly release flat files (CSV) as text with a file-order column.

Every cell is read as text; only an empty cell is NULL, so ``NA`` and ``*`` survive for the
numeric parser to reject. Header names are trimmed and lower-cased. Columns are selected by
header name, never by position, so extra columns are ignored and missing ones are reported.
"""

from __future__ import annotations

import logging
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.sources.schemas import RELEASE_KEY_COLUMNS, RELEASE_TEXT_SCHEMA

log = logging.getLogger(__name__)


class MissingKeyColumn(ValueError):
    """A release lacks a key column (provider id or procedure code)."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def select_with_drift(
    df: DataFrame,
    schema: StructType = RELEASE_TEXT_SCHEMA,
    keys: list[str] = RELEASE_KEY_COLUMNS,
    keep: list[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Select ``schema``'s columns by name, typed; a missing column becomes a typed NULL.

    Returns the frame and the list of missing columns. A missing key column is an error.
    Columns named in ``keep`` (such as file-order columns) are carried along unchanged.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    missing_keys = [k for k in keys if k in missing]
    if missing_keys:
        raise MissingKeyColumn(f"release lacks key column(s): {', '.join(missing_keys)}")
    if missing:
        log.warning("release lacks column(s) %s; they load as NULL", ", ".join(missing))
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in (keep or []) if c in present]
    return df.select(*cols, *extra), missing


def _read_by_name(spark: SparkSession, path: str, quoted_newlines: bool) -> DataFrame:
    """All CSV files of ``path``, each with the columns that its own header names."""
    files = [unquote(f) for f in sorted(spark.read.text(path).inputFiles())]
    parts = []
    for file in files or [path]:
        reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
        part = normalize_headers(reader.option("multiLine", quoted_newlines).csv(file))
        parts.append(
            part.select(
                "*",
                F.col("_metadata.file_name").alias("source_file"),
                F.col("_metadata.file_block_start").alias("_split_start"),
                F.monotonically_increasing_id().alias("_row_order"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_flat_file(
    spark: SparkSession, path: str, release_year: int | None = None, quoted_newlines: bool = False
) -> DataFrame:
    """Read one or more release CSV files as text lines in file order.

    Files may order their columns differently or lack some, which are then NULL. Set
    ``quoted_newlines`` for files with line ends inside quoted cells; those files are not split.

    Adds ``source_file`` (file name), ``file_line`` (record number in the file, the header
    being line 1) and, when given, ``release_year``. Record numbers are computed without
    a single-task pass: each input split is counted, the few split counts are summed in
    order, and each row adds its offset within the split. Row ids are taken at the scan,
    where they depend only on the file split and the position in it, so the two scans
    below (split counts and rows) agree without copying the input anywhere.
    """
    tagged = _read_by_name(spark, path, quoted_newlines)
    splits = tagged.groupBy("source_file", "_split_start").agg(
        F.count(F.lit(1)).alias("_split_rows"), F.min("_row_order").alias("_split_first")
    )
    in_file = Window.partitionBy("source_file").orderBy("_split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_rows_before", F.coalesce(F.sum("_split_rows").over(in_file), F.lit(0)))
    lines = tagged.join(splits, ["source_file", "_split_start"]).withColumn(
        "file_line", F.col("_rows_before") + (F.col("_row_order") - F.col("_split_first")) + 2
    )
    lines = lines.drop("_split_start", "_row_order", "_split_rows", "_split_first", "_rows_before")
    if release_year is not None:
        lines = lines.withColumn("release_year", F.lit(release_year))
    return lines
