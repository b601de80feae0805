"""Batch-versioned outputs of ``foreachBatch`` merges on plain Parquet.

A job cannot safely overwrite the Parquet it reads, and ``foreachBatch`` may replay a batch
after a failure. So batch ``n`` reads only complete outputs of earlier batches and writes its
own ``batch=n`` folder in overwrite mode: a replay rewrites the same folder with the same
content. Spark's ``_SUCCESS`` marker tells complete outputs from partial ones.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_BATCH = re.compile(r"^batch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a complete output below ``root``, ascending."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        m = _BATCH.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))
