"""Register of every provider and procedure code ever delivered, extended file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from claimlens.operators.dedup import first_per_key, new_keys
from claimlens.session import run_folder
from claimlens.sources.tables import stream_source_path, table_path
from claimlens.streaming import versions

ARRIVAL = ["first_year", "source_file", "file_line"]
# Key and label column of each type of key.
KEYS = {"provider": ("rndrng_npi", "rndrng_prvdr_last_org_name"), "procedure": ("hcpcs_cd", "hcpcs_desc")}
LINE_SCHEMA = StructType(
    [StructField(c, StringType()) for pair in KEYS.values() for c in pair]
    + [StructField("release_year", IntegerType()), StructField("source_file", StringType()), StructField("file_line", LongType())]
)
REGISTER_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("key_type", "key_value", "label")]
    + [StructField("first_year", IntegerType()), StructField("source_file", StringType()), StructField("file_line", LongType())]
)


def first_lines(lines: DataFrame) -> DataFrame:
    """The line that brings each key first, by release year, file and line number."""
    keys = F.array(*[F.struct(F.lit(kind).alias("key_type"), F.col(k).alias("key_value"), F.col(label).alias("label")) for kind, (k, label) in KEYS.items()])
    rows = lines.select(F.explode(keys).alias("k"), F.col("release_year").alias("first_year"), "source_file", "file_line")
    return first_per_key(rows.select("k.*", *ARRIVAL), ["key_type", "key_value"], ARRIVAL)


class KeyRegister:
    """An append-only register: each batch adds the keys that no earlier batch brought.

    Keys compare as exact text. As long as files arrive in the order of their releases, the
    result doesn't depend on how they are grouped into batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.register_root, self.checkpoint = f"{root.rstrip('/')}/register", f"{root.rstrip('/')}/_checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body; a replay leaves out what the batch itself wrote before."""
        added = new_keys(first_lines(batch), self.register(batch_id), ["key_type", "key_value"])
        versions.write_batch(added, self.register_root, batch_id)

    def run(self, source_path: str, files_per_batch: int | None = None) -> None:
        """Read the files that arrived since the last run, then stop."""
        reader = self.spark.readStream.schema(LINE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(stream_source_path(source_path)).writeStream.foreachBatch(self.apply_batch)
        writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start().awaitTermination()

    def register(self, before: int | None = None) -> DataFrame:
        """All keys (that batches before ``before`` brought)."""
        done = [b for b in versions.complete_batches(self.spark, self.register_root) if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], REGISTER_SCHEMA)
        return self.spark.read.schema(REGISTER_SCHEMA).parquet(*[versions.batch_path(self.register_root, b) for b in done])


def new_key_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider and procedure code of the releases, with the line that brought it first."""
    job = KeyRegister(spark, run_folder(spark, "key_register"))
    job.run(table_path(data_dir, "release_rows"))
    return job.register()
