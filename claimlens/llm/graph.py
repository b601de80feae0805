"""Connected components of a large set of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component.

    ``links`` has two columns of one type; direction, repeats and links of a node to itself do
    not matter. Returns (node, component) for every node with a link to another one.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones and itself, to the smallest of them. Each step is a grouped minimum and a join,
    so a node with very many links is pre-aggregated in the first and can be split in the second.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = written(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "smallest")
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = written(large, "links")
        smallest = written(large.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        small = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.union(smallest.select("u", "m")).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every edge now leads to its component's smallest member.
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
