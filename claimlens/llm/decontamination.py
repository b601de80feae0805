"""Benchmark passages in documents, found with a prefix-filtered set join.

A benchmark item is the set of its windows of ten words. A document that contains a window also
contains the window's rarest word, so that one word is all that has to be joined; the window's
place around it and its words are then compared exactly.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import written
from claimlens.sources.tables import read_table

WINDOW = 10
# Windows that are broadcast at a time; a larger benchmark takes more passes over the documents.
BLOCK = 200_000


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits and of all other non-ASCII characters."""
    low = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, words) for each window of ``size`` words; a shorter item is one window."""
    tokens = items.select(F.col("item_id"), words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("tokens") - size + 1))
    return tokens.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("tokens", i, size))).alias("words")).distinct()


def _in_blocks(table: DataFrame, number: str, limit: int) -> list[DataFrame]:
    """``table`` cut into tables of at most ``limit`` rows by its row number."""
    rows = table.count()
    return [table.where(F.col(number).between(at, at + limit - 1)) for at in range(0, max(rows, 1), limit)]


def _numbered(table: DataFrame, name: str, numbers: str) -> DataFrame:
    """``table``, written, with row numbers from 0: tasks number their rows from where the one before ends."""
    table = written(table.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    sizes = {r.part: r.n for r in table.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before, total = [], 0
    for p in sorted(sizes):
        before += [F.lit(p), F.lit(total)]
        total += sizes[p]
    start = F.create_map(*before)[part] if before else F.lit(0)
    return table.withColumn(numbers, start + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at")


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), held against ``items`` (item_id, text).

    Returns doc_id, text_hash, n_words, n_hit (words inside any occurrence of an item's window),
    n_items (items with such a window), items_sha256 (of their ids, sorted as text and joined by
    commas) and contaminated. A NULL text has no words. Rows that repeat id and text each get
    the same result. Without items nothing is hit.
    """
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("tokens"))
    of_items = written(item_windows(items, size), "item-windows")
    windows = _numbered(of_items.select("words").distinct(), "windows", "window")

    # How often the benchmark's words occur in all documents.
    vocabulary = _numbered(windows.select(F.explode("words").alias("word")).distinct(), "benchmark-words", "word_at")
    every = tokens.select(F.explode("tokens").alias("word"))
    counts = reduce(
        DataFrame.unionAll,
        [every.join(F.broadcast(part.select("word")), "word").groupBy("word").agg(F.count("*").alias("n")) for part in _in_blocks(vocabulary, "word_at", block)],
    )
    # A window with a word that no document has can't occur and needs no place in the join.
    placed = windows.select("window", "words", F.posexplode("words").alias("offset", "word")).join(written(counts, "word-counts"), "word", "left")
    rarest = placed.groupBy("window").agg(
        F.first("words").alias("words"), F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rare")
    )
    keys = _numbered(rarest.where("rare.n > 0").select("window", "words", "rare.word", "rare.offset"), "window-keys", "key_at")

    # Each document's list of words ends with an empty one, which meets an empty window: that
    # row carries the number of words of the document, found or not.
    end = docs.sparkSession.range(1).select(
        F.lit(-1).cast("long").alias("window"), F.array().cast("array<string>").alias("words"), F.lit("").alias("word"), F.lit(0).alias("offset")
    )
    places = tokens.select("doc_id", "text_hash", "tokens", F.posexplode(F.concat("tokens", F.array(F.lit("")))).alias("place", "token"))
    start = F.col("place") - F.col("offset")
    found = []
    for i, part in enumerate(_in_blocks(keys, "key_at", block)):
        part = part.drop("key_at")
        part = part.unionByName(end) if i == 0 else part
        same = (start >= 0) & (F.slice("tokens", F.greatest(F.lit(1), start + 1), F.size("words")) == F.col("words"))
        found.append(places.join(F.broadcast(part), (F.col("token") == F.col("word")) & same).select("doc_id", "text_hash", "place", "window", start.alias("start"), F.size("words").alias("length")))
    hit = F.col("window") >= 0
    by_text = reduce(DataFrame.unionAll, found).groupBy("doc_id", "text_hash").agg(
        F.max(F.when(~hit, F.col("place"))).alias("n_words"),
        F.count(F.when(~hit, 1)).alias("copies"),
        F.collect_set(F.when(hit, F.struct("start", "length", "window"))).alias("spans"),
    )
    by_text = written(by_text, "passages")

    nothing = F.struct(F.lit(0).alias("to"), F.lit(0).alias("n"))
    covered = F.aggregate(
        F.sort_array("spans"), nothing,
        lambda a, s: F.struct(
            F.greatest(a["to"], s["start"] + s["length"]).alias("to"),
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["to"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    hits = by_text.where(F.size("spans") > 0).select("doc_id", "text_hash", F.explode(F.array_distinct(F.transform("spans", lambda s: s["window"]))).alias("window"))
    numbered_items = of_items.join(windows, "words").select("window", F.col("item_id").cast("string").alias("item"))
    per_text = hits.join(numbered_items, "window").groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("item")).alias("items"))
    per_text = per_text.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "items")
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return (
        by_text.join(per_text, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            "doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), F.size(items_of).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", items_of), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's text stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).drop("text_hash")
