"""Raw layer: typed claims, providers and procedures from release lines.

A release line carries provider, procedure and measure columns. The loader keeps every line
as a raw claim, and one provider row per NPI and one procedure row per code, taken from the
first line in file order (``source_file``, then ``file_line``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import is_bad_number, parse_decimal, parse_whole
from claimlens.operators.dedup import first_per_key
from claimlens.sources.schemas import (
    CLAIM_AMOUNT_COLUMNS,
    NUMERIC_SOURCE_COLUMNS,
    PROCEDURE_TEXT_COLUMNS,
    PROVIDER_TEXT_COLUMNS,
)
from claimlens.sources.tables import read_table

RUN_DATE = dt.date(2025, 1, 2)
FILE_ORDER = ["source_file", "file_line"]


def release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release lines table of a data folder."""
    return read_table(spark, data_dir, "release_rows")


def _stamp(df: DataFrame, run_date: dt.date, year_col: str = "release_year") -> DataFrame:
    return df.withColumn("load_date", F.lit(run_date)).withColumn("data_year", F.col(year_col).cast("int"))


def raw_claims(lines: DataFrame, run_date: dt.date = RUN_DATE, keep_order: bool = False) -> DataFrame:
    """Every line as a typed claim row; numbers parsed, run date and release year stamped."""
    order = [F.col(c) for c in FILE_ORDER] if keep_order else []
    return lines.select(
        *order,
        "rndrng_npi",
        "hcpcs_cd",
        "place_of_srvc",
        parse_whole(F.col("tot_benes")).alias("tot_benes"),
        *[parse_decimal(F.col(c)).alias(c) for c in CLAIM_AMOUNT_COLUMNS],
        F.lit(run_date).alias("load_date"),
        F.col("release_year").cast("int").alias("data_year"),
    )


def raw_providers(lines: DataFrame, run_date: dt.date = RUN_DATE, only: list[str] | None = None) -> DataFrame:
    """One row per (release, NPI as exact text) from the NPI's first line in file order.

    With ``only``, just those provider columns are carried through the per-key pick (the
    others are typed NULLs): a consumer needing the state alone does not shuffle names and
    addresses.
    """
    carried = [c for c in PROVIDER_TEXT_COLUMNS if only is None or c == "rndrng_npi" or c in only]
    picked = first_per_key(
        lines.select("release_year", *carried, *FILE_ORDER),
        ["release_year", "rndrng_npi"],
        FILE_ORDER,
        repeats=True,
    )
    cols = [
        (parse_decimal(F.col(c), 4, 1) if c == "rndrng_prvdr_ruca" else F.col(c)).alias(c)
        if c in carried
        else F.lit(None).cast("decimal(4,1)" if c == "rndrng_prvdr_ruca" else "string").alias(c)
        for c in PROVIDER_TEXT_COLUMNS
    ]
    return _stamp(picked, run_date).select(*cols, "load_date", "data_year")


def raw_procedures(lines: DataFrame, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One row per (release, code as exact text) from the code's first line in file order."""
    picked = first_per_key(
        lines.select("release_year", *PROCEDURE_TEXT_COLUMNS, *FILE_ORDER),
        ["release_year", "hcpcs_cd"],
        FILE_ORDER,
        repeats=True,
    )
    return _stamp(picked, run_date).select(*PROCEDURE_TEXT_COLUMNS, "load_date", "data_year")


def first_lines(lines: DataFrame, limit: int, cell_lines: int = 65_536) -> DataFrame:
    """The first ``limit`` lines in file order (a trial load's chunk cap); all if there are fewer.

    Lines are counted, whatever their numbers: ranges of ``cell_lines`` line numbers are counted
    first, ranges before the cut are kept whole, and only the range with the cut is put in
    order. No global sort and no single-task top-k of a million rows.
    """
    cell = F.floor(F.col("file_line") / cell_lines)
    cells = lines.groupBy("source_file", cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("source_file", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_allowance", F.lit(limit) - F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    begun = lines.withColumn("_cell", cell).join(cells.where(F.col("_allowance") > 0), ["source_file", "_cell"])
    whole = begun.where(F.col("_rows") <= F.col("_allowance"))
    in_order = Window.partitionBy("source_file", "_cell").orderBy("file_line")
    cut = begun.where(F.col("_rows") > F.col("_allowance")).withColumn("_place", F.row_number().over(in_order))
    cut = cut.where(F.col("_place") <= F.col("_allowance")).drop("_place")
    return whole.unionByName(cut).select(*lines.columns)


def bad_numeric_cells(lines: DataFrame) -> DataFrame:
    """Per release and numeric column, the cells that are non-NULL but not a plain decimal.

    One pass: a conditional count per column, then the eight counts are unpivoted.
    """
    counts = lines.groupBy(F.col("release_year").cast("int").alias("data_year")).agg(
        *[F.count_if(is_bad_number(F.col(c))).alias(c) for c in NUMERIC_SOURCE_COLUMNS]
    )
    return counts.unpivot("data_year", NUMERIC_SOURCE_COLUMNS, "column_name", "bad_cells").select(
        "data_year", "column_name", F.col("bad_cells").cast("bigint")
    )


# Jobs over a data folder.

def raw_claims_load(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Typed raw claims of one release."""
    lines = release_lines(spark, data_dir).where(F.col("release_year") == year)
    return raw_claims(lines)


def raw_providers_load(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Raw providers of one release: one row per NPI from its first line."""
    lines = release_lines(spark, data_dir).where(F.col("release_year") == year)
    return raw_providers(lines)


def raw_procedures_load(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Raw procedures of one release: one row per code from its first line."""
    lines = release_lines(spark, data_dir).where(F.col("release_year") == year)
    return raw_procedures(lines)


def ingest_first_rows(spark: SparkSession, data_dir: str, year: int = 2023, limit: int = 1_000_000) -> DataFrame:
    """Trial load of the first ``limit`` lines of a release, with their file position."""
    lines = release_lines(spark, data_dir).where(F.col("release_year") == year)
    return raw_claims(first_lines(lines, limit), keep_order=True)


def bad_numeric_cells_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-audit count of unparseable numeric cells per release and column."""
    return bad_numeric_cells(release_lines(spark, data_dir))


def all_raw_claims(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Raw claims of every release (each release stamped with its own year)."""
    return raw_claims(release_lines(spark, data_dir), run_date)


def all_raw_providers(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, only: list[str] | None = None
) -> DataFrame:
    """Raw providers of every release (optionally only some provider columns)."""
    return raw_providers(release_lines(spark, data_dir), run_date, only)


def all_raw_procedures(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Raw procedures of every release."""
    return raw_procedures(release_lines(spark, data_dir), run_date)


class EmptyRelease(ValueError):
    """A release has no lines."""


def load_release(
    lines: DataFrame,
    store: "RawStore",
    year: int,
    run_date: dt.date = RUN_DATE,
    before: dict[str, int] | None = None,
) -> list["LoadAudit"]:
    """Load one release into the raw store, replacing only ``year``; returns three audits.

    Headers are normalized and columns selected by name (missing ones load as NULL). The
    release feeds the claims, providers and procedures writes. From Parquet files each of them
    reads just its own columns; lines of text files are parsed once and kept meanwhile (memory,
    spilling to disk), and a lost executor just recomputes its share. A release
    without lines is an error: its writes touch no partition, so nothing is replaced. The
    three writes are independent jobs and are submitted together. ``before`` may carry the
    tables' row counts from the previous load to save counting them again.
    """
    from pyspark import StorageLevel

    from claimlens.session import run_jobs
    from claimlens.sources.flat_file import normalize_headers, select_with_drift

    release = normalize_headers(lines).where(F.col("release_year") == year)
    release, _missing = select_with_drift(release, keep=["release_year", *FILE_ORDER])
    parsed = not all(f.endswith(".parquet") for f in lines.inputFiles())
    if parsed:
        release = release.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = ("claims", "providers", "procedures")
        before = dict(before) if before else {t: store.count(t) for t in tables}
        store.create()
        builders = {"claims": raw_claims, "providers": raw_providers, "procedures": raw_procedures}
        audits = run_jobs(*[
            (lambda t=t: store.replace_year(t, builders[t](release, run_date), year, before[t])) for t in tables
        ])
        if audits[0].rows_inbound == 0:
            # Empty writes touch no partition, so nothing was replaced.
            raise EmptyRelease(f"release {year} has no lines")
        return audits
    finally:
        if parsed:
            release.unpersist()


def ingest_release(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023, 2023),
    run_date: dt.date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Load each release in turn into fresh raw tables and return the load audit.

    One row per load and table: rows before (-1 if the table did not exist), rows written,
    rows after, rows of the loaded year and whether that equals the rows written.
    """
    from claimlens.session import run_folder
    from claimlens.sources.raw_store import RawStore

    store = RawStore(spark, root or run_folder(spark, "raw"))
    lines = release_lines(spark, data_dir)
    rows = []
    counts = None  # rows per table after the previous load
    for load_no, year in enumerate(years, start=1):
        audits = load_release(lines, store, year, run_date, counts)
        counts = {a.table_name: a.rows_after for a in audits}
        for audit in audits:
            rows.append(
                (load_no, audit.table_name, audit.data_year, audit.rows_before, audit.rows_inbound,
                 audit.rows_after, audit.year_rows, audit.count_ok)
            )
    return spark.createDataFrame(
        rows,
        "load_no int, table_name string, data_year int, rows_before bigint, rows_inbound bigint, "
        "rows_after bigint, year_rows bigint, count_ok boolean",
    )
