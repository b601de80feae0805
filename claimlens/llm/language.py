"""Language identification with bit-sliced Bloom filters over letter n-grams.

One table of slots serves all languages: bit ``l`` of a slot is set if an n-gram of language
``l`` was put there, so a few lookups return every language that contains an n-gram. A text's
language is the one that contains most of its n-grams, after taking out the share that the
filter shows by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import written
from claimlens.llm.text import LETTERS, chunks
from claimlens.sources.tables import read_table

UNKNOWN = "und"
# Odd multipliers, one for each lookup of an n-gram.
HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
RESULT = "lang string, score double"
# Bytes of text that a task looks at together; n-grams take about thirty times that memory.
SLICE = 1 << 20
# N-gram counts that a task holds at most.
MOST_HELD = 1_000_000


@dataclass
class LanguageFilter:
    """``masks``: a row of language bits for each slot; ``chance``: how often an n-gram that a
    language lacks still shows it."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray
    commonest: int


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Four-byte n-grams of letters with single gaps between words.

    Returns (n-grams, which of them lie inside one text, start of each text among them).
    """
    low = LETTERS[data]
    keep = np.ones(len(low), bool)
    keep[1:] = (low[1:] != 0) | (low[:-1] != 0)
    at = np.concatenate([[0], np.cumsum(keep)])[offsets]
    low = np.insert(low[keep], at, 0)  # a gap before each text and after the last
    at = at + np.arange(len(at))
    low = np.concatenate([low, np.zeros(3, np.uint8)])
    grams = np.ndarray((len(low) - 3,), "<u4", low.tobytes(), strides=(1,)).copy()
    inside = np.ones(len(grams), bool)
    for back in (0, 1, 2):
        last = at[1:] - back
        inside[last[last >= 0]] = False
    return grams[: at[-1]], inside[: at[-1]], at[:-1]


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The given texts, or a single very long one slice by slice (n-grams at the cuts don't count)."""
    if len(data) <= 2 * SLICE:
        yield data, offsets
        return
    for at in range(0, len(data), SLICE):
        part = data[at : at + SLICE]
        yield part, np.array([0, len(part)])


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint32(33 - int(size).bit_length())
    grams = grams ^ (grams >> np.uint32(15))
    return [(grams * m) >> shift for m in HASHES]


def learn(
    docs: DataFrame, text: str = "text", lang: str = "lang", share: float = 0.2, least: int = 2, most_slots: int = 1 << 23
) -> LanguageFilter:
    """Fit the filter on all rows whose ``lang`` is not NULL.

    An n-gram belongs to a language if it occurs there ``least`` times and at ``share`` or more
    of the rate in the language that uses it most; words quoted from another language thus stay
    out. The table has at least eight slots for each n-gram, up to ``most_slots``; beyond that
    it fills up and the correction for chance grows. Without rows the filter knows no language.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where("lang is not null")
    known = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(known)
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), np.uint8), np.zeros(0), 0)
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)

        def rows_of(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            gram, lang = (key & np.uint64(0xFFFFFFFF)).astype(np.int64), (key >> np.uint64(32)).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(lang), pa.array(n)], ["gram", "lang", "n"])

        for batch in batches:
            langs = np.array([number[x] for x in batch.column(1).to_pylist()], np.uint64)
            for row, to, run, marks in chunks(batch.column(0), SLICE):
                for data, offsets in _slices(run, marks):
                    grams, inside, at = _ngrams(data, offsets)
                    code = np.repeat(langs[row:to] << np.uint64(32), np.diff([*at, len(grams)])) | grams
                    key, n = np.unique(code[inside], return_counts=True)
                    keys.append(key)
                    counts.append(n)
                    held += len(key)
                    if held > MOST_HELD:
                        key, n = merged()
                        keys, counts, held = [key], [n], len(key)
                        if held > MOST_HELD // 2:  # Spark adds up what is sent on early
                            yield rows_of(key, n)
                            keys, counts, held = [], [], 0
        if keys:
            yield rows_of(*merged())

    counts = written(rows.mapInArrow(count, "gram long, lang int, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n")), "language-ngrams")
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter(languages, np.zeros((1, 1), np.uint8), np.zeros(len(languages)), 0)
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    belongs = (
        counts.withColumn("rate", F.col("n") / total[F.col("lang")])
        .groupBy("gram")
        .agg(F.collect_list(F.struct("lang", "n", "rate")).alias("seen"), F.max("rate").alias("top"))
        .select("gram", F.explode(F.filter("seen", lambda x: (x["n"] >= least) & (x["rate"] >= F.col("top") * share))).alias("x"))
        .select("gram", "x.lang")
    )
    size = 1 << min(max(10, (8 * counts.select("gram").distinct().count()).bit_length()), most_slots.bit_length() - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, langs = batch.column(0).to_numpy().astype(np.uint32), batch.column(1).to_numpy()
            slots = np.concatenate(_slots(grams, size)).astype(np.int32)
            langs = np.tile(langs, len(HASHES))
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(langs // 8), pa.array(1 << (langs % 8))], ["slot", "part", "bits"])

    slots = belongs.mapInArrow(place, "slot int, part int, bits int").groupBy("slot", "part").agg(F.bit_or("bits").alias("bits")).toPandas()
    masks = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
    masks[slots["slot"], slots["part"]] = slots["bits"]
    filled = np.array([np.count_nonzero(masks[:, i // 8] & (1 << (i % 8))) / size for i in range(len(languages))])
    return LanguageFilter(languages, masks, filled ** len(HASHES), max(range(len(languages)), key=lambda i: known[languages[i]]))


def identify(spark: SparkSession, model: LanguageFilter, text: Column) -> Column:
    """A struct (lang, score) for each text.

    ``score`` is the winner's part of what the languages contain of the text, from 0 to 1, apart
    from n-grams that all of them have. A
    text that is NULL or has no letter is ``und`` with score 0; so is every text if the filter
    knows no language. A text too short for an n-gram, or with none known, gets the commonest
    language with score 0. Of languages with equal counts the first by name wins.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def best(column: pa.Array) -> pa.Array:
        model = shared.value
        winners, scores = [], []
        everything = np.packbits(np.arange(8 * model.masks.shape[1]) < len(model.languages), bitorder="little")
        for _, _, run, marks in chunks(column, SLICE):
            n = hits = 0
            for data, offsets in _slices(run, marks):
                grams, inside, at = _ngrams(data, offsets)
                masks = None
                for slots in _slots(grams, len(model.masks)):
                    found = model.masks[slots]
                    masks = found if masks is None else masks & found
                masks[~inside] = 0
                if len(model.languages) > 1:  # what all languages contain tells nothing
                    masks[(masks == everything).all(1)] = 0
                n = n + np.add.reduceat(inside, at, dtype=np.int64)
                hits = hits + np.stack([np.add.reduceat(masks[:, i // 8] >> (i % 8) & 1, at, dtype=np.int64) for i in range(len(model.languages))], 1)
            n = np.maximum(1, n)
            part = np.maximum(0, (hits / n[:, None] - model.chance) / (1 - np.minimum(model.chance, 0.999)))
            total = part.sum(1)
            winners.append(np.where(total > 0, part.argmax(1), model.commonest))
            scores.append(part.max(1) / np.where(total > 0, total, 1))
        names = pa.array(model.languages).take(pa.array(np.concatenate([*winners, np.zeros(0, int)]).astype(np.int64)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([*scores, np.zeros(0)]))], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    found = best(F.coalesce(text.cast("string"), F.lit("")))
    return F.when(F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from learning: CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents with a known one."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    found = identify(spark, learn(docs.where("not held_out")), F.col("text"))
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
