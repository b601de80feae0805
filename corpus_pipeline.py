"""From raw documents to training shards, one written table after another.

Each stage takes (spark, docs, data_dir) and returns the documents it lets through, with their
columns unchanged; the last returns their places in the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.decontamination import find_passages
from claimlens.llm.language import UNKNOWN, identify, learn
from claimlens.llm.mixing import mix
from claimlens.llm.near_duplicates import near_duplicates
from claimlens.llm.sharding import sharded
from claimlens.llm.tables import column_name, sent_if_small, text_key, written
from claimlens.sources.tables import read_table

# A text whose leading language has less than this part of what is known of it has no language.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; all if it names none."""
    model = learn(docs)
    if not model.languages:
        return docs
    name = column_name(docs.columns, "found")
    found = docs.withColumn(name, identify(spark, model, F.col("text")))
    return found.where((F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id."""
    found = written(near_duplicates(docs.select("doc_id", "text")), "near-duplicates")
    counted = found.groupBy("doc_id", "text_key", "kept").agg(F.count("*").alias("n")).where("not kept or n > 1")
    counted = sent_if_small(written(counted, "duplicate-rows"))
    key = F.coalesce(text_key(docs["text"]), F.lit(b""))
    same = docs["doc_id"].eqNullSafe(counted["doc_id"]) & (key == counted["text_key"])
    single = docs.join(counted, same, "left_anti")
    repeated = counted.where("kept")
    if repeated.isEmpty():
        return single
    # Rows that repeat id and text: one of them stays as well.
    return single.unionAll(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table."""
    found = find_passages(docs.select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hit = sent_if_small(written(found.where("contaminated").select("doc_id", "text_hash").distinct(), "contaminated-rows"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["text_hash"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources repeatedly where the mixture uses them again."""
    return mix(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and place of each document."""
    return sharded(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
