"""Quality filter: perplexity under a modified Kneser-Ney model of trusted text.

The model is an interpolated n-gram model over characters of any script. Its counts grow with the
text it learns from, so they stay in tables that Spark joins: every n-gram that some document
uses gets its probability by joins with the counts of trusted text. Documents then look up the
n-grams that make up most of all text in a table whose size is bounded, and join the rest.
Texts are kept unless their perplexity lies outside the range usual for trusted texts of their
language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.tables import sent_if_small, written
from claimlens.llm.text import chunks
from claimlens.sources.tables import read_table

# An n-gram is a number with BITS bits for each character, the last one lowest.
ORDER, BITS = 5, 12
SYMBOLS = 1 << BITS
# N-grams that make up more than one in so many of all are sent to every task; there can't be more of them.
COMMON = 1 << 22
CHUNK_BYTES = 1 << 18
# Different n-grams that one task holds before it sends their counts on.
HELD = 2_000_000


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of UTF-8 texts and each text's start among them.

    Characters up to U+0FFF (Latin, Greek, Cyrillic, Hebrew, Arabic, Indic scripts, Thai) are
    their own symbols, others share those above ASCII. White space is one symbol, and so are digits.
    """
    first = (data & 0xC0) != 0x80
    lead = np.flatnonzero(first)
    points = data[lead].astype(np.int64)
    padded = np.pad(data, (0, 3)).astype(np.int64)
    for least, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        at = np.flatnonzero(data[lead] >= least)
        points[at] = padded[lead[at]] & bits
        for i in range(1, more + 1):
            points[at] = points[at] << 6 | padded[lead[at] + i] & 0x3F
    points = np.where(points < SYMBOLS, points, 128 + points % (SYMBOLS - 128))
    points[(points >= 9) & (points <= 13)] = 32
    points[(points >= 48) & (points <= 57)] = 48
    return points, np.concatenate([[0], np.cumsum(first)])[offsets]


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, and each text's start; a text begins as after white space."""
    symbols, at = _symbols(data, offsets)
    padded = np.insert(symbols, np.repeat(at[:-1], ORDER - 1), 32)
    codes = np.zeros(len(padded), np.int64)
    for back in range(ORDER):
        codes[back:] |= padded[: len(padded) - back] << (BITS * back)
    real = np.ones(len(padded), bool)
    first = at[:-1] + np.arange(len(at) - 1) * (ORDER - 1)
    for i in range(ORDER - 1):
        real[first + i] = False
    return codes[real], at


def count_ngrams(rows: DataFrame) -> DataFrame:
    """How often each n-gram occurs in ``rows`` (text, trusted): in all texts and in trusted ones (code, n, trusted)."""

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, at = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
        return codes, np.bincount(at, np.concatenate([n for _, n in held]), len(codes)).astype(np.int64)

    def sent(codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes >> 1), pa.array(n), pa.array(n * (codes & 1))], ["code", "n", "trusted"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for row, to, data, offsets in chunks(batch.column(0), CHUNK_BYTES):
                codes, at = _ngrams(data, offsets)
                held.append(np.unique(codes << 1 | np.repeat(trusted[row:to], np.diff(at)), return_counts=True))
                size += len(held[-1][0])
                if size > HELD:
                    held = [summed(held)]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield sent(*held[0])
                        held, size = [], 0
        if held:
            yield sent(*summed(held))

    counted = rows.select("text", "trusted").mapInArrow(count, "code long, n long, trusted long")
    return counted.groupBy("code").agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted"))


def _discounts(counts: DataFrame) -> list[float]:
    """What an n-gram counted once, twice or more often gives up, from how many were counted 1 to 4 times."""
    times = {r.n: r.types for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("types")).collect()}
    n1, n2, n3, n4 = (times.get(i, 0) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = (1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1))
    return [min(max(d, 0.1), i) for i, d in enumerate(raw, 1)]


def _suffix(order: int) -> Column:
    """The last ``order`` characters of the n-gram in ``code``."""
    return F.col("code").bitwiseAND((1 << BITS * order) - 1)


def probabilities(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """Probability of the last character of each n-gram of ``asked`` (code) after the ones before it (code, p).

    ``counts`` (code, n) are those of the trusted text. Below the highest order an n-gram counts once for each
    different character before it. What a context saves by discounts goes to the shorter n-gram;
    a context never seen leaves all to it. Below single characters all are equally likely.
    """
    tables = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = written(tables[order + 1].groupBy(_suffix(order).alias("code")).agg(F.count("*").alias("n")), "quality-counts")
    below = None
    for order in range(1, ORDER + 1):
        less = _discounts(tables[order])
        discount = F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])
        context = F.shiftright("code", BITS).alias("context")
        contexts = tables[order].groupBy(context).agg(F.sum("n").alias("total"), F.sum(discount).alias("saved"))
        own = tables[order].select("code", (F.col("n") - discount).alias("own"))
        wanted = asked if order == ORDER else asked.select(_suffix(order).alias("code")).distinct()
        joined = wanted.join(own, "code", "left").select("code", context, _suffix(order - 1).alias("shorter"), "own").join(contexts, "context", "left")
        shorter = F.lit(1.0 / SYMBOLS)
        if below is not None:
            joined, shorter = joined.join(below.select(F.col("code").alias("shorter"), "p"), "shorter"), F.col("p")
        seen = (F.coalesce("own", F.lit(0.0)) + F.col("saved") * shorter) / F.col("total")
        below = written(joined.select("code", F.coalesce(seen, shorter).alias("p")), "quality-model")
    return below


def perplexity(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` (text and others) with their text replaced by its length and perplexity for a character.

    ``counts`` is the written result of ``count_ngrams`` for the same texts. An empty text has
    perplexity 1; without any trusted text all characters are equally likely.
    """
    spark = rows.sparkSession
    model = probabilities(counts.select("code"), counts.where("trusted > 0").select("code", F.col("trusted").alias("n")))
    bits = written(counts.select("code", "n").join(model, "code").select("code", "n", (-F.log2("p")).cast("float").alias("bits")), "quality-bits")
    often = (bits.agg(F.sum("n")).first()[0] or 0) / COMMON
    common = bits.where(F.col("n") > often).select("code", "bits").toArrow()
    order = np.argsort(codes := common["code"].to_numpy())
    shared = spark.sparkContext.broadcast((codes[order], common["bits"].to_numpy()[order]))

    @F.arrow_udf("length long, bits double, rest array<long>")
    def look_up(column: pa.Array) -> pa.Array:
        known, worth = shared.value
        length, bits, rest, rests = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in chunks(column, CHUNK_BYTES):
            codes, at = _ngrams(data, offsets)
            different, where = np.unique(codes, return_inverse=True)
            near = np.minimum(np.searchsorted(known, different), max(len(known) - 1, 0))
            found = known[near] == different if len(known) else np.zeros(len(different), bool)
            each = np.where(found, worth[near], 0) if len(known) else np.zeros(len(different))
            missing = ~found[where]
            length.append(np.diff(at))
            bits.append(np.diff(np.concatenate([[0], np.cumsum(each[where], dtype=np.float64)])[at]))
            rest.append(codes[missing])
            rests.append(np.diff(np.concatenate([[0], np.cumsum(missing)])[at]))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(rests))]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(length)), pa.array(np.concatenate(bits)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rest)))], ["length", "bits", "rest"]
        )

    others = [c for c in rows.columns if c != "text"]
    looked = written(rows.select(*others, F.monotonically_increasing_id().alias("row"), look_up("text").alias("own")), "quality-texts")
    # No n-gram left here is common, so none makes the join uneven.
    rare = looked.select("row", F.explode("own.rest").alias("code")).join(bits.where(F.col("n") <= often).select("code", "bits"), "code")
    rare = rare.groupBy("row").agg(F.sum("bits").alias("more"))
    total = F.col("own.bits") + F.coalesce("more", F.lit(0.0))
    return looked.join(rare, "row", "left").select(*others, F.col("own.length").alias("length"), F.pow(F.lit(2.0), total / F.greatest("own.length", F.lit(1))).alias("perplexity"))


def judge(docs: DataFrame, good: DataFrame, low: float = 0.002, high: float = 0.998) -> DataFrame:
    """``docs`` (doc_id, lang, text) with perplexity, its language's limits and whether it is kept.

    The model learns from all rows whose doc_id is in ``good`` (doc_id). The limits are quantiles of
    the trusted texts' perplexity in the same language, NULL being one; a language without trusted
    texts takes those of all, and without any trusted text every text is kept. Empty and NULL texts
    are not kept. An empty table gives an empty result.
    """
    marks = sent_if_small(written(good.where("doc_id is not null").select("doc_id").distinct().withColumn("trusted", F.lit(True)), "trusted-documents"))
    rows = docs.select("doc_id", "lang", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = lambda table: table.join(marks, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    counts = written(count_ngrams(marked(rows)), "quality-ngrams")
    scored = written(marked(perplexity(rows, counts)), "quality-scores").withColumn("filled", F.col("length") > 0)
    usual = F.percentile_approx("perplexity", [low, high], 10_000)
    known = scored.where("trusted and filled")
    limits = known.groupBy(F.col("lang").alias("of_lang")).agg(usual.alias("range"))
    general = known.agg(usual.alias("range")).first()["range"]
    general = F.array(*[F.lit(x) for x in general]) if general else F.lit(None).cast("array<double>")
    return (
        scored.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("range", F.coalesce("range", general))
        .select(
            "doc_id", "lang", "trusted", "perplexity", F.col("range")[0].alias("lowest"), F.col("range")[1].alias("highest"),
            (F.col("filled") & F.coalesce(F.col("perplexity").between(F.col("range")[0], F.col("range")[1]), F.lit(True))).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for every document; trusted are all those labelled good."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where("quality = 1"))
