"""Typed raw tables on a file system, partitioned by ``data_year``.

A load replaces only the partition of the year it loads (dynamic partition overwrite), so
earlier releases stay. Each load reports an audit row per table: rows before (-1 when the
table did not exist), rows written, rows after and rows of the loaded year.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.sources.schemas import RAW_CLAIMS_SCHEMA, RAW_PROCEDURES_SCHEMA, RAW_PROVIDERS_SCHEMA

RAW_TABLES = {
    "claims": RAW_CLAIMS_SCHEMA,
    "providers": RAW_PROVIDERS_SCHEMA,
    "procedures": RAW_PROCEDURES_SCHEMA,
}


@dataclass
class LoadAudit:
    table_name: str
    data_year: int
    rows_before: int
    rows_inbound: int
    rows_after: int
    year_rows: int

    @property
    def count_ok(self) -> bool:
        return self.year_rows == self.rows_inbound


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class RawStore:
    """The raw layer below ``root``: one folder per table, partitioned by ``data_year``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/raw_{table}"

    def exists(self, table: str) -> bool:
        return _exists(self.spark, self.path(table))

    def create(self, only: list[str] | None = None) -> None:
        """Create the typed raw tables that do not exist yet (empty, with their schema)."""
        for name, schema in RAW_TABLES.items():
            if only and name not in only:
                continue
            if not self.exists(name):
                empty = self.spark.createDataFrame([], schema)
                empty.write.mode("overwrite").partitionBy("data_year").parquet(self.path(name))

    def read(self, table: str) -> DataFrame:
        schema: StructType = RAW_TABLES[table]
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*[f.name for f in schema.fields])

    def count(self, table: str, year: int | None = None) -> int:
        if not self.exists(table):
            return -1
        df = self.read(table)
        if year is not None:
            df = df.where(F.col("data_year") == year)
        return df.count()

    def replace_year(self, table: str, rows: DataFrame, year: int, before: int | None = None) -> LoadAudit:
        """Write ``rows`` (all of ``year``) into ``table``, replacing only that year's partition.

        ``before`` is the table's row count before the load (-1 when it did not exist);
        it is counted here when not given. Rows written are observed during the write, and
        the table and year counts after it come from one aggregate.
        """
        before = self.count(table) if before is None else before
        observed = Observation(f"load_{table}_{year}")
        rows = rows.observe(observed, F.count(F.lit(1)).alias("rows"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("data_year")
            .parquet(self.path(table))
        )
        inbound = int(observed.get["rows"])
        after = self.read(table).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("data_year") == year).alias("year_rows")
        ).first()
        return LoadAudit(table, year, before, inbound, int(after["rows"]), int(after["year_rows"]))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local checks."""
    return path[5:] if path.startswith("file:") else path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_folder(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)
