"""Shards of nearly equal size by longest-processing-time scheduling.

Rows with equal texts form a group and stay together. Groups are taken by size, the largest
first, and each goes to the least loaded place. That is done twice: tasks pack their groups into
bundles, and the far fewer bundles are then dealt to the shards in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import text_key, written
from claimlens.sources.tables import read_table

# Groups that a task packs at a time, the bundles it makes of them, and the bundles that are
# dealt at once; more than that are packed again first.
GROUPS, BUNDLES, DEALT = 20_000, 4_000, 200_000


def least_loaded(sizes: Iterable[int], places: int) -> np.ndarray:
    """Place of each size: from the largest down, each goes where least has gone so far.

    Of equal sizes the first comes first, of equal loads the lowest place.
    """
    sizes = np.fromiter(sizes, np.int64)
    out = np.empty(len(sizes), np.int64)
    loads = [(0, place) for place in range(places)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        load, place = loads[0]
        out[i] = place
        heapq.heapreplace(loads, (load + int(sizes[i]), place))
    return out


def _deal(groups: DataFrame, shards: int) -> DataFrame:
    """(group, shard) for each row of ``groups`` (group, size, both written)."""
    spark = groups.sparkSession
    parts = 1 + groups.count() // GROUPS

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("group", "ascending")])
        bundle = least_loaded(table["size"].to_numpy(), BUNDLES) + table["part"][0].as_py() * BUNDLES
        return pa.table({"group": table["group"], "size": table["size"], "bundle": bundle})

    kind = groups.schema["group"].dataType.simpleString()
    dealt = groups.withColumn("part", F.pmod(F.xxhash64("group", F.lit(parts)), F.lit(parts)))
    packed = written(dealt.groupBy("part").applyInArrow(pack, f"group {kind}, size long, bundle long"), "bundled-groups")
    bundles = packed.groupBy("bundle").agg(F.sum("size").alias("size"))
    if parts * BUNDLES > DEALT:
        placed = _deal(written(bundles.withColumnRenamed("bundle", "group"), "bundles"), shards).withColumnRenamed("group", "bundle")
        return packed.join(placed, "bundle").select("group", "shard")
    table = bundles.orderBy("bundle").toPandas()
    table["shard"] = least_loaded(table["size"], shards).astype("int32")
    placed = spark.createDataFrame(table[["bundle", "shard"]], "bundle long, shard int")
    return packed.join(F.broadcast(placed), "bundle").select("group", "shard")  # at most DEALT rows


def assign_shards(docs: DataFrame, shards: int = 8, cell: int = 5_000) -> DataFrame:
    """Shard and place for each row of ``docs`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard and slot. Slots
    number a shard's rows from 0 without gaps, ``cell`` rows or so by one task. Rows with equal
    texts, NULL ones too, share a shard; text_crc32 is NULL for a NULL text.
    """
    data = F.col("text").cast("string").cast("binary")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length(data), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.coalesce(text_key(F.col("text")), F.lit(b"")).alias("group"),
    )
    rows = written(rows, "sized-rows")
    groups = written(rows.groupBy("group").agg(F.sum("size").alias("size")), "sized-groups")
    placed = written(_deal(groups, shards), "placed-groups")
    cells = 1 + rows.count() // (shards * cell)
    dealt = written(rows.join(placed, "group").withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells))), "sharded-rows")
    counts = dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    starts = counts.select("shard", "cell", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    numbered = dealt.withColumn("place", place).join(starts, ["shard", "cell"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, equal texts together."""
    return sharded(read_table(spark, data_dir, "documents"))


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """:func:`assign_shards` with the law the shards follow; shards by size don't grow in place."""
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
