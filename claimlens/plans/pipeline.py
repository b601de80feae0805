"""Mart publication and the daily build.

The daily build ingests the newest release into the raw tables, gates the raw data, builds
staging views and the five marts from the raw tables, writes each mart (replacing the
previous one), runs the model tests and finally the mart gate. A failing ingest or raw gate
stops every later step; once marts are written, failing tests stop only the mart gate.
Every step's outcome is reported.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans import ingest, quality_reports as qr
from claimlens.plans.models import RUN_TIMESTAMP, Marts, build_marts, marts_from_raw, provider_history
from claimlens.sources.raw_store import RawStore

log = logging.getLogger(__name__)

MART_NAMES = ["dim_providers", "dim_procedures", "dim_geography", "dim_date", "fct_claims"]


def write_mart(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as mart ``name`` below ``root``, replacing it, and return the written table."""
    from claimlens.plans.descriptions import with_descriptions

    path = f"{root.rstrip('/')}/{name}"
    with_descriptions(df, name).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_staging(m: Marts) -> None:
    """Publish the staging views under their names for SQL users."""
    m.stg_claims.createOrReplaceTempView("stg_claims")
    m.stg_providers.createOrReplaceTempView("stg_providers")
    m.stg_procedures.createOrReplaceTempView("stg_procedures")


def export_marts(marts: dict[str, DataFrame], root: str, year: int) -> DataFrame:
    """Typed extract of the five marts for a dashboard; the fact holds only ``year``.

    Returns one row per mart with the number of rows written (counted from the extract).
    """
    from claimlens.session import run_jobs

    spark = next(iter(marts.values())).sparkSession

    def extract(name: str):
        df = marts[name]
        if name == "fct_claims":
            df = df.where(F.col("data_year") == year)
        return name, write_mart(df, root, name).count()

    rows = run_jobs(*[(lambda n=n: extract(n)) for n in MART_NAMES])
    return spark.createDataFrame(rows, "mart string, rows_written bigint")


@dataclass
class PipelineRun:
    """Outcome of one daily build."""

    steps: list[tuple[str, str, str]] = field(default_factory=list)
    marts: dict[str, int] = field(default_factory=dict)

    def step(self, name: str, status: str, detail: str = "") -> None:
        log.info("step %s: %s %s", name, status, detail)
        self.steps.append((name, status, detail))

    @property
    def ok(self) -> bool:
        return all(s != "FAILED" for _, s, _ in self.steps)


def run_daily(
    spark: SparkSession,
    lines: DataFrame,
    store: RawStore,
    marts_root: str,
    year: int,
    run_date: dt.date = ingest.RUN_DATE,
    loaded_at: dt.datetime = RUN_TIMESTAMP,
    raw_min_rows: int = 1000,
    mart_minimums: dict[str, int] | None = None,
) -> PipelineRun:
    """Ingest ``year`` → raw gate → staging → marts → model tests → mart gate.

    ``raw_min_rows`` and ``mart_minimums`` are the gates' thresholds.
    """
    run = PipelineRun()
    try:
        audits = ingest.load_release(lines, store, year, run_date)
        run.step("ingest", "OK", "; ".join(f"{a.table_name}={a.rows_inbound}" for a in audits))
    except Exception as exc:  # a failed ingest stops the build
        run.step("ingest", "FAILED", str(exc))
        return run
    raw_claims = store.read("claims")
    try:
        gate = qr.enforce_raw_gate(qr.raw_gate(raw_claims, raw_min_rows))
        run.step("raw_gate", gate["status"], str(gate))
    except qr.GateFailed as exc:
        run.step("raw_gate", "FAILED", str(exc))
        return run
    m = marts_from_raw(spark, raw_claims, store.read("providers"), store.read("procedures"), loaded_at)
    publish_staging(m)
    run.step("staging", "OK")
    from claimlens.plans.published import write_marts

    built = write_marts(spark, m, marts_root)
    written = built.by_name()
    for name, df in written.items():
        run.marts[name] = df.count()
    run.step("marts", "OK", str(run.marts))
    try:
        failing = qr.enforce_model_suite(qr.model_suite(built))
        run.step("model_tests", "OK" if not failing else "WARN", f"{len(failing)} warning(s)")
    except qr.GateFailed as exc:
        run.step("model_tests", "FAILED", str(exc))
        return run
    try:
        qr.enforce_mart_gate(qr.mart_gate(written, mart_minimums or qr.MART_MINIMUMS))
        run.step("mart_gate", "OK")
    except qr.GateFailed as exc:
        run.step("mart_gate", "FAILED", str(exc))
    return run


# Mart jobs over a data folder ------------------------------------------------------------------

def _build_and_write(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from claimlens.session import run_folder

    return write_mart(build_marts(spark, data_dir).by_name()[name], run_folder(spark, "marts"), name)


def build_dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_write(spark, data_dir, "dim_providers")


def build_dim_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_write(spark, data_dir, "dim_procedures")


def build_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_write(spark, data_dir, "dim_geography")


def build_provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provider dimension with history and return it."""
    from claimlens.session import run_folder

    history = provider_history(build_marts(spark, data_dir).stg_providers)
    return write_mart(history, run_folder(spark, "marts"), "provider_history")


def build_fct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_and_write(spark, data_dir, "fct_claims")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day spine with calendar and fiscal attributes over the years the claims cover."""
    from claimlens.plans.models import dim_date_for_years
    from claimlens.plans.published import published_marts

    return dim_date_for_years(published_marts(spark, data_dir).fct_claims)


def export_marts_job(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Extract the published marts of ``data_dir`` for a dashboard, the fact limited to ``year``."""
    from claimlens.plans.published import published_marts
    from claimlens.session import run_folder

    return export_marts(published_marts(spark, data_dir).by_name(), run_folder(spark, "export"), year)


def stg_claims_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marts(spark, data_dir).stg_claims


def stg_providers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marts(spark, data_dir).stg_providers


def stg_procedures_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marts(spark, data_dir).stg_procedures
