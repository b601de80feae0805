"""Published marts: built once per version of the input, then read by every report.

Dashboards do not rebuild the star for each visual. The first report over a data folder
builds the five marts from the release lines and writes them below the shared folder, the
first one that needs the star view also writes its table; later reports read those Parquet tables. The folder name carries
a signature of the input files (path, size and modification time), so new or changed input
gets a fresh build and a stale mart is never read. Writes are complete tables marked by
Spark's ``_SUCCESS`` file; an incomplete folder is simply built again.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.dealing import dealt
from claimlens.plans.descriptions import with_descriptions
from claimlens.plans.models import (
    FACT_COLUMNS,
    Marts,
    build_marts,
    claim_measures,
    claims_star,
    dim_geography,
    dim_providers,
)
from claimlens.sources.tables import table_path



def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of every input file's path, size and modification time (metadata only)."""
    parts = []
    for path in paths:
        fs, p, _ = _hadoop(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def _complete(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _hadoop(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


class PublishedMarts(Marts):
    """Marts read from their published tables; staging views stay lazy over the input.

    ``publish_star`` writes the star's table, when it is first asked for, and returns it.
    """

    publish_star: Callable[[], DataFrame]
    star_table: DataFrame | None = None

    def star(self) -> DataFrame:
        with _STAR:
            if self.star_table is None:
                self.star_table = self.publish_star()
        return self.star_table


_OPENED: dict[tuple[str, str], Marts] = {}
_OPENING = threading.Lock()
_STAR = threading.Lock()


def write_marts(spark: SparkSession, built: Marts, root: str, reuse: bool = False) -> Marts:
    """Write the five marts of ``built`` below ``root``, and the star table once it is asked for;
    return them read back.

    The per-release provider pick feeds two dimensions, so it is written once (as
    ``_stg_providers``) and both read it. Independent dimensions are written together; the
    fact and the star are then built from the written tables, so no shared chain is
    computed twice. Claims are dealt by provider, who has at most one line for each code, place
    and year: the fact's groups and its join with the providers then need a single shuffle, and
    the groups of a task fit in its memory. Fact and star are partitioned by year, so a report
    over some years reads only their files. With ``reuse``, tables already complete in ``root`` are read, not
    rebuilt.
    """
    from claimlens.session import run_jobs

    def publish(name: str, make, by_year: bool = False) -> DataFrame:
        path, made = f"{root}/{name}", make()
        if not (reuse and _complete(spark, path)):
            # Static overwriting also for partitions: only then Spark marks the table complete.
            writer = with_descriptions(made, name).write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer = writer.option("compression", "zstd")
            (writer.partitionBy("data_year") if by_year else writer).parquet(path)
        return spark.read.parquet(path).select(*made.columns)

    stg_providers, procedures, dates = run_jobs(
        lambda: publish("_stg_providers", lambda: built.stg_providers),
        lambda: publish("dim_procedures", lambda: built.dim_procedures),
        lambda: publish("dim_date", lambda: built.dim_date),
    )
    providers, geography = run_jobs(
        lambda: publish("dim_providers", lambda: dim_providers(stg_providers)),
        lambda: publish("dim_geography", lambda: dim_geography(stg_providers)),
    )
    fact = publish(
        "fct_claims",
        lambda: claim_measures(dealt(built.stg_claims, "provider_npi"))
        .join(providers.select("provider_npi", "state_abbr"), "provider_npi", "left")
        .select(*FACT_COLUMNS),
        by_year=True,
    )
    marts = PublishedMarts(
        stg_claims=built.stg_claims,
        stg_providers=stg_providers,
        stg_procedures=built.stg_procedures,
        dim_providers=providers,
        dim_procedures=procedures,
        dim_geography=geography,
        dim_date=dates,
        fct_claims=fact,
    )

    def publish_star() -> DataFrame:
        # Each year is written on its own: a write that splits rows by year sorts them first, and
        # these are the widest of all.
        path, made = f"{root}/claims_star", claims_star(fact, providers, procedures, geography, dates)

        def write(year: int | None) -> None:
            part = f"{path}/data_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
            if not (reuse and _complete(spark, part)):
                rows = made.where(F.col("data_year").eqNullSafe(F.lit(year))).drop("data_year")
                rows.write.mode("overwrite").option("compression", "zstd").parquet(part)

        years = [r.data_year for r in fact.select("data_year").distinct().collect()]
        run_jobs(*[(lambda y=y: write(y)) for y in years])
        return spark.read.parquet(path).select(*made.columns)

    marts.publish_star = publish_star
    return marts


def published_marts(spark: SparkSession, data_dir: str) -> Marts:
    """The marts of ``data_dir``, building and publishing them on first use.

    Within one application the opened marts of an input version are reused, so a report
    costs only its own scan and aggregation.
    """
    from claimlens.session import shared_dir

    sig = input_signature(spark, [table_path(data_dir, "release_rows")])
    root = f"{shared_dir(spark)}/published-marts-{sig}"
    key = (spark.sparkContext.applicationId, root)
    with _OPENING:  # one build per input version, even when reports start together
        if key not in _OPENED:
            _OPENED[key] = write_marts(spark, build_marts(spark, data_dir), root, reuse=True)
    return _OPENED[key]
