"""Incremental merge of the claims change feed into a keyed staging table.

The change table is read as a stream with an explicit schema. Every micro-batch reduces its
commits to net changes, folds them in commit order into those buckets of the target that
their keys fall into and writes these again; it also refreshes the live per-year figures after
every applied commit. Progress is checkpointed, so a restart resumes after the last committed batch and a
replayed batch rewrites identical output. With ``once=True`` the stream processes what is
available and stops (on demand); otherwise it triggers hourly. No batch runs without input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from claimlens.functions.calendar import ntz
from claimlens.functions.numeric import MONEY
from claimlens.operators.cdc import TARGET_KEY, fold_changes, net_changes
from claimlens.sources.schemas import CLAIM_CHANGES_SCHEMA
from claimlens.sources.tables import stream_source_path, table_path
from claimlens.streaming import versions
from claimlens.streaming.buckets import BucketedTable

TARGET_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": n, "type": t, "nullable": True, "metadata": {}}
            for n, t in [
                ("provider_npi", "string"), ("hcpcs_code", "string"), ("place_of_service", "string"),
                ("data_year", "integer"), ("beneficiary_count", "long"), ("total_services", MONEY),
                ("beneficiary_day_svcs", MONEY), ("avg_submitted_charge", MONEY), ("avg_medicare_allowed", MONEY),
                ("avg_medicare_payment", MONEY), ("avg_medicare_stdz", MONEY), ("load_date", "date"),
                ("stream_processed_at", "timestamp_ntz"),
            ]
        ],
    }
)

FACT_KEY = ["provider_npi", "hcpcs_code", "data_year"]

LIVE_SCHEMA = StructType(
    [
        StructField("commit_version", LongType()),
        StructField("data_year", IntegerType()),
        StructField("row_count", LongType()),
        StructField("services_sum", DecimalType(38, 2)),
        StructField("services_n", LongType()),
        StructField("payment_sum", DecimalType(38, 4)),
        StructField("payment_n", LongType()),
    ]
)


def _contrib(v):
    """Figures one row contributes: rows, services (and count), exact payment (and count)."""
    svc = v["total_services"]
    pay = v["avg_medicare_payment"] * svc
    present = v.isNotNull()
    return {
        "row_count": F.when(present, 1).otherwise(0),
        "services_sum": F.coalesce(svc, F.lit(0)).cast("decimal(38,2)"),
        "services_n": F.when(svc.isNotNull(), 1).otherwise(0),
        "payment_sum": F.coalesce(pay, F.lit(0)).cast("decimal(38,4)"),
        "payment_n": F.when(pay.isNotNull(), 1).otherwise(0),
    }


def year_figures(target: DataFrame) -> DataFrame:
    """Raw per-year figures of a target (sums and counts of non-NULL values)."""
    pay = F.col("avg_medicare_payment") * F.col("total_services")
    return target.groupBy("data_year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("total_services"), F.lit(0)).cast("decimal(38,2)").alias("services_sum"),
        F.count("total_services").alias("services_n"),
        F.coalesce(F.sum(pay), F.lit(0)).cast("decimal(38,4)").alias("payment_sum"),
        F.count(pay).alias("payment_n"),
    )


def figures_after_commits(base: DataFrame, states: DataFrame) -> DataFrame:
    """Per (commit, year) touched by ``states``: the year's figures right after that commit."""
    after, before = _contrib(F.col("v_after")), _contrib(F.col("v_before"))
    deltas = states.select(
        "commit_version",
        F.col("_key")["data_year"].alias("data_year"),
        *[(after[k] - before[k]).alias(k) for k in after],
    )
    per = deltas.groupBy("commit_version", "data_year").agg(*[F.sum(k).alias(k) for k in after])
    w = Window.partitionBy("data_year").orderBy("commit_version").rowsBetween(Window.unboundedPreceding, 0)
    running = per.select("commit_version", "data_year", *[F.sum(k).over(w).alias(k) for k in after])
    b = base.select("data_year", *[F.col(k).alias(f"_b_{k}") for k in after])
    joined = running.join(b, "data_year", "left")
    return joined.select(
        F.col("commit_version").cast("bigint"),
        F.col("data_year").cast("int"),
        *[(F.coalesce(F.col(f"_b_{k}"), F.lit(0)) + F.col(k)).cast(LIVE_SCHEMA[k].dataType).alias(k) for k in after],
    )


def live_view(figures: DataFrame) -> DataFrame:
    """Presentation of raw figures: rows, services (NULL when none) and payment in cents."""
    return figures.where(F.col("row_count") > 0).select(
        "data_year",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.when(F.col("services_n") > 0, F.col("services_sum")).cast("decimal(38,2)").alias("total_services"),
        F.when(F.col("payment_n") > 0, F.round(F.col("payment_sum"), 2)).cast("decimal(38,2)").alias("total_payment"),
    )


class ClaimsMerge:
    """The merge job's folders: target versions, live figures and the stream checkpoint."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        # All places of service of a provider, procedure and year share a bucket.
        self.table = BucketedTable(spark, f"{self.root}/target", TARGET_SCHEMA, FACT_KEY, buckets)
        self.live_root = f"{self.root}/live"
        self.checkpoint = f"{self.root}/_checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> list[int]:
        """``foreachBatch`` body: fold the batch's commits and write target and live figures.

        Returns the buckets that were written.
        """
        net = net_changes(batch).checkpoint()
        touched = self.table.touched(net)
        prev = self.table.read(batch_id, touched)
        # Rows written by this batch are stamped with the latest commit time it applies: the
        # same on a replay, so a replayed batch rewrites identical rows.
        stamp = batch.agg(F.max("_commit_timestamp")).first()[0]
        now = ntz(stamp) if stamp is not None else None
        new_rows, states = fold_changes(prev, net, now=now, settle=lambda s: s.checkpoint())
        self.table.write(new_rows, batch_id, touched)
        versions.write_batch(figures_after_commits(self._figures(batch_id), states), self.live_root, batch_id)
        return touched

    def run(self, source_path: str, once: bool = True, every: str = "60 minutes"):
        """Start the stream; with ``once`` process what is available and stop, else trigger ``every``.

        Returns the streaming query (already finished when ``once``). On a timed trigger,
        ``processAllAvailable`` returns only after a later trigger finds no new input.
        """
        stream = self.spark.readStream.schema(CLAIM_CHANGES_SCHEMA).parquet(stream_source_path(source_path))
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
        query = writer.start()
        if once:
            query.awaitTermination()
        return query

    def target(self) -> DataFrame:
        return self.table.read()

    def _figures(self, before: int | None = None) -> DataFrame:
        """Raw figures of each year after the last commit (of the batches before ``before``)."""
        done = [b for b in versions.complete_batches(self.spark, self.live_root) if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], LIVE_SCHEMA)
        figures = self.spark.read.schema(LIVE_SCHEMA).parquet(*[versions.batch_path(self.live_root, b) for b in done])
        values = F.struct(*[c for c in LIVE_SCHEMA.fieldNames() if c != "data_year"])
        return figures.groupBy("data_year").agg(F.max_by(values, "commit_version").alias("f")).select("data_year", "f.*")

    def live(self) -> DataFrame:
        """Latest figures per year across all batches."""
        return live_view(self._figures())


def claim_changes_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge stream over the change table (on demand) and return the final target."""
    from claimlens.session import run_folder

    job = ClaimsMerge(spark, run_folder(spark, "claims_merge"))
    job.run(table_path(data_dir, "claim_changes"), once=True)
    return job.target()


def live_payment_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge stream and return the live per-year figures after the last commit."""
    from claimlens.session import run_folder

    job = ClaimsMerge(spark, run_folder(spark, "claims_live"))
    job.run(table_path(data_dir, "claim_changes"), once=True)
    return job.live()


def net_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changes of every commit of the change table (batch read)."""
    from claimlens.sources.tables import read_table

    return net_changes(read_table(spark, data_dir, "claim_changes", CLAIM_CHANGES_SCHEMA))


__all__ = ["ClaimsMerge", "TARGET_KEY", "claim_changes_merge_stream", "live_payment_by_year", "net_changes_report"]
