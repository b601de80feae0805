"""Streams over the payer claims landing table: an append-only copy and a keyed upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from claimlens.operators.cdc import upsert_latest
from claimlens.sources.schemas import PAYER_CLAIMS_SCHEMA
from claimlens.sources.tables import stream_source_path, table_path
from claimlens.streaming.buckets import BucketedTable

MUTABLE = ["claim_status", "paid_amount", "loaded_at"]


def landing_stream(
    spark: SparkSession, source_path: str, sink: str, checkpoint: str, once: bool = True, every: str = "60 minutes"
):
    """Append every newly landed row to a Parquet sink exactly once.

    With ``once`` it processes what has landed and stops; otherwise it triggers ``every``.

    The file sink commits each batch's files in its own log together with the source
    offsets in the checkpoint, so after a stop the stream resumes without loss or repeat.
    """
    stream = spark.readStream.schema(PAYER_CLAIMS_SCHEMA).parquet(stream_source_path(source_path))
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# The stored target also keeps when each claim was first loaded.
FIRST = "first_loaded_at"
STATE_SCHEMA = StructType([*PAYER_CLAIMS_SCHEMA.fields, StructField(FIRST, PAYER_CLAIMS_SCHEMA["loaded_at"].dataType)])


class PayerClaimsUpsert:
    """Keeps a staging table of payer claims current: insert new claims, update known ones."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = BucketedTable(spark, f"{self.root}/target", STATE_SCHEMA, ["claim_id"], buckets)
        self.checkpoint = f"{self.root}/_checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: rewrite the buckets that the batch's claims fall into."""
        touched = self.table.touched(batch)
        prev = self.table.read(batch_id, touched)
        new = upsert_latest(prev, batch.select(*PAYER_CLAIMS_SCHEMA.fieldNames()), "claim_id", MUTABLE, "loaded_at", FIRST)
        self.table.write(new, batch_id, touched)

    def run(self, source_path: str, once: bool = True, every: str = "60 minutes"):
        """Start the stream; with ``once`` process what is available and stop, else trigger ``every``.

        Returns the streaming query (already finished when ``once``). On a timed trigger,
        ``processAllAvailable`` returns only after a later trigger finds no new input.
        """
        stream = self.spark.readStream.schema(PAYER_CLAIMS_SCHEMA).parquet(stream_source_path(source_path))
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
        query = writer.start()
        if once:
            query.awaitTermination()
        return query

    def target(self) -> DataFrame:
        return self.table.read().drop(FIRST)


HOURS_SCHEMA = StructType([
    StructField("claim_id", StringType()), StructField("run_hour", TimestampNTZType()), StructField("rows_landed", LongType()),
    StructField("last", StructType([StructField("loaded_at", TimestampNTZType()), StructField("paid_amount", DecimalType(12, 2))])),
])


class MergeLog:
    """Log of the hourly merge, kept as one row for each claim and hour in which it landed.

    A row counts in its own hour however late it is read; the log is added up when it is asked for.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.table = BucketedTable(spark, f"{root.rstrip('/')}/hours", HOURS_SCHEMA, ["claim_id"], buckets)
        self.checkpoint = f"{root.rstrip('/')}/_checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: add the batch's rows to the hours of their claims."""
        touched = self.table.touched(batch)
        new = batch.select(
            "claim_id", F.date_trunc("hour", F.col("loaded_at")).cast("timestamp_ntz").alias("run_hour"), F.lit(1).cast("long").alias("rows_landed"),
            F.struct("loaded_at", "paid_amount").alias("last"),
        )
        rows = self.table.read(batch_id, touched).unionByName(new).groupBy("claim_id", "run_hour")
        self.table.write(rows.agg(F.sum("rows_landed").alias("rows_landed"), F.max("last").alias("last")), batch_id, touched)

    def run(self, source_path: str) -> None:
        """Read what has landed since the last run, then stop."""
        stream = self.spark.readStream.schema(PAYER_CLAIMS_SCHEMA).parquet(stream_source_path(source_path))
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()

    def log(self) -> DataFrame:
        """Rows landed, claims inserted and updated, and the change of the total paid, by hour."""
        claim = Window.partitionBy("claim_id").orderBy("run_hour")
        paid = F.coalesce("last.paid_amount", F.lit(0))
        first = (F.row_number().over(claim) == 1).cast("long")
        change = paid - F.coalesce(F.lag(paid).over(claim), F.lit(0))
        return self.table.read().select("run_hour", "rows_landed", first.alias("first"), change.alias("change")).groupBy("run_hour").agg(
            F.sum("rows_landed").alias("rows_landed"), F.sum("first").alias("claims_inserted"),
            (F.count(F.lit(1)) - F.sum("first")).alias("claims_updated"), F.sum("change").cast("decimal(38,2)").alias("paid_change"),
        )


def hourly_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log's stream over the landing table (on demand) and return the log."""
    from claimlens.session import run_folder

    job = MergeLog(spark, run_folder(spark, "merge_log"))
    job.run(table_path(data_dir, "payer_claims"))
    return job.log()


def payer_claims_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert stream over the landing table (on demand) and return the staging table."""
    from claimlens.session import run_folder

    job = PayerClaimsUpsert(spark, run_folder(spark, "payer_upsert"))
    job.run(table_path(data_dir, "payer_claims"), once=True)
    return job.target()


def payer_claims_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append stream from the start of the landing table and return the sink's rows."""
    from claimlens.session import run_folder

    root = run_folder(spark, "payer_landing")
    landing_stream(spark, table_path(data_dir, "payer_claims"), f"{root}/sink", f"{root}/_checkpoint", once=True)
    return spark.read.schema(PAYER_CLAIMS_SCHEMA).parquet(f"{root}/sink")
