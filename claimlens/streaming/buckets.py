"""Keyed outputs of ``foreachBatch`` merges, of which a batch rewrites only what it touches.

Rows are dealt to a fixed number of buckets by a hash of their key. Batch ``n`` writes the
buckets its keys fall into as ``batch=n/bucket=k`` and then a small list that names, for every
bucket, the batch that wrote it last. A replayed batch starts from the list before it and
writes the same files again; a batch without its list doesn't count.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.streaming.versions import _fs, batch_path, complete_batches

LIST = "_buckets.json"


class BucketedTable:
    """A table below ``root`` with ``schema``, in ``buckets`` parts by a hash of ``keys``.

    Choose the number of buckets once for a table, so that one is about as large as a file
    should be; it can't be changed later.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], buckets: int = 64):
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root, schema, list(keys), buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def batches(self) -> list[int]:
        """Batches that were written completely, ascending."""
        done = []
        for batch in complete_batches(self.spark, self.root):
            fs, path, _ = _fs(self.spark, f"{batch_path(self.root, batch)}/{LIST}")
            if fs.exists(path):
                done.append(batch)
        return done

    def _written(self, before: int | None) -> dict[int, int]:
        """For each bucket with rows the batch that wrote it last (before batch ``before``)."""
        done = [b for b in self.batches() if before is None or b < before]
        if not done:
            return {}
        fs, path, jvm = _fs(self.spark, f"{batch_path(self.root, done[-1])}/{LIST}")
        stream = fs.open(path)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {int(k): v for k, v in json.loads(text).items()}

    def read(self, before: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The table as the last batch (before batch ``before``) left it, or only some ``buckets``."""
        paths = [
            f"{batch_path(self.root, batch)}/bucket={k}"
            for k, batch in sorted(self._written(before).items()) if buckets is None or k in buckets
        ]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch: int, touched: Sequence[int]) -> None:
        """Replace the ``touched`` buckets by ``rows``, which hold all that belongs in them."""
        path = batch_path(self.root, batch)
        dealt = rows.select(*self.schema.fieldNames(), self._bucket().alias("bucket")).repartition("bucket")
        # Static overwriting: only then Spark marks the folder complete.
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)
        fs, folder, jvm = _fs(self.spark, path)
        filled = {int(s.getPath().getName()[7:]) for s in fs.listStatus(folder) if s.getPath().getName().startswith("bucket=")}
        kept = {k: b for k, b in self._written(batch).items() if k not in touched}
        out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, LIST), True)
        try:
            out.write(bytearray(json.dumps(kept | dict.fromkeys(sorted(filled), batch)).encode()))
        finally:
            out.close()
