"""Near-duplicate texts by Order MinHash.

A text is the sequence of its runs of five words; a run that repeats is labelled with its
occurrence. Each of several hash functions picks the two runs with the smallest values and keeps
them in text order, so that two texts agree on a pick if they share runs in the same order.
Texts that agree on one are compared by aligning their runs within a band. Where many texts agree
on a pick, each is first compared with one of them; those still apart, with a text that consists
most of what they share. What is left is searched for every similar pair by the rarest runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.graph import components
from claimlens.llm.tables import text_key, written
from claimlens.llm.text import ALPHANUMERIC, chunks, find_words, hash_words, mix
from claimlens.sources.tables import read_table

RUN = 5
SKETCHES = 10
# A run in more texts than this tells too little about a text to compare it with all others that have it.
CROWDED = 50
# Bytes of text, and words, that a task looks at together; their runs take up to a hundred times that memory.
SLICE = 1 << 20
MOST_WORDS = 1 << 18
# A text with more runs to look for doesn't list those before each; its pairs may be found repeatedly.
MOST_BEFORE = 64
_ODD = mix(np.arange(1, 2 * SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def _runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of five words, repeats told apart, and each text's first run.

    A text of one to four words is a single run. ``first`` marks the texts' first words.
    """
    padded = np.concatenate([words, np.zeros(RUN - 1, np.uint64)])
    n = np.diff(first)
    room = np.repeat(first[1:], n) - np.arange(len(words))  # words from here to the end of the text
    runs = np.zeros(len(words), np.uint64)
    for i in range(RUN):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + np.where(room > i, padded[i : i + len(words)], np.uint64(7))
    start = np.repeat(first[:-1], n) == np.arange(len(words))
    keep = (room >= RUN) | start
    runs = runs[keep]
    at = np.concatenate([[0], np.cumsum(keep)])[first]
    text = np.repeat(np.arange(len(n)), np.diff(at)).astype(np.uint64)
    return mix(runs + np.uint64(0xD1B54A32D192ED03) * _occurrence(mix(runs ^ mix(text + np.uint64(1))))), at


def _occurrence(values: np.ndarray) -> np.ndarray:
    """For each value how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    out = np.empty(len(values), np.uint64)
    out[order] = np.arange(len(values)) - np.repeat(start, np.diff([*start, len(values)]))
    return out


def _picks(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SKETCHES picks for each text with a run; ``at`` marks their first runs."""
    out = np.empty((len(at) - 1, SKETCHES), np.uint64)
    size = np.diff(at)
    for j in range(SKETCHES):
        value = (runs ^ (runs >> np.uint64(32))) * _ODD[j]
        value ^= value >> np.uint64(29)
        found = []
        for _ in range(2):
            least = np.minimum.reduceat(value, at[:-1])
            where = np.flatnonzero(value == np.repeat(least, size))
            where = where[np.searchsorted(where, at[:-1])]
            found.append(where)
            value[where] = np.uint64(0xFFFFFFFFFFFFFFFF)
        early, late = np.minimum(*found), np.maximum(*found)
        out[:, j] = mix(runs[early] * np.uint64(3) + runs[late] + _ODD[SKETCHES + j])
    return out


def _sketch(column: pa.Array) -> pa.Array:
    """Number of runs, picks and two-byte word hashes of each text; no picks for one without words."""
    n, picks, short = [], [], []
    for _, _, data, offsets in chunks(column, SLICE):
        words = find_words(data, offsets, ALPHANUMERIC)
        hashes = hash_words(words)
        runs, at = _runs(hashes, words.first)
        size = np.diff(at)
        found = iter(_picks(runs, np.unique(at)).view(np.int64) if len(runs) else ())
        picks += [next(found) if k else None for k in size]
        n.append(size)
        low = (hashes >> np.uint64(48)).astype(np.uint16)
        short += [low[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
    n = np.concatenate([*n, np.zeros(0, int)])
    return pa.StructArray.from_arrays([pa.array(n, pa.int32()), pa.array(picks, pa.list_(pa.int64())), pa.array(short, pa.binary())], ["runs", "picks", "words"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Runs that two texts share in the same order, divided by all their different runs.

    ``a`` and ``b`` are word hashes. Texts that reach ``least`` can't be shifted against each
    other by more runs than they may have unmatched, so only that band is aligned.
    """
    runs = [_runs(x.astype(np.uint64), np.array([0, len(x)]))[0] for x in (a, b)]
    total = len(runs[0]) + len(runs[1])
    if not total:
        return 0.0
    _, in_a, in_b = np.intersect1d(*runs, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= total * (1 - least) / (1 + least) + 1
    line = in_b[near][np.argsort(in_a[near])]
    common = len(line)
    if common / (total - common) < least:
        return common / max(1, total - common)
    if (np.diff(line) < 0).any():  # the longest rising part is the best alignment
        tails: list[int] = []
        for x in line.tolist():
            i = bisect_left(tails, x)
            tails[i : i + 1] = [x]
        common = len(tails)
    return common / (total - common)


def _similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """``a`` and ``b`` of the pairs (a, b, a_words, b_words) whose words are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x, np.uint16) for x in batch.column(i).to_pylist()] for i in (2, 3))
            keep = pa.array([aligned_similarity(x, y, similarity) >= similarity for x, y in zip(a, b)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return pairs.select("a", "b", "a_words", "b_words").mapInArrow(verify, "a binary, b binary")


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (id, place, run) for each run of the texts (id, words)."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), [np.frombuffer(x, np.uint16) for x in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, texts)])
        row = 0
        while row < len(texts):
            to = max(row + 1, int(np.searchsorted(ends, ends[row] + MOST_WORDS, "right")) - 1)
            runs, at = _runs(np.concatenate(texts[row:to]).astype(np.uint64), ends[row : to + 1] - ends[row])
            place = np.arange(len(runs)) - np.repeat(at[:-1], np.diff(at))
            columns = [np.repeat(ids[row:to], np.diff(at)), place.astype(np.int32), runs.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "place", "run"])
            row = to


def _one_by_one(texts: DataFrame, runs: str) -> DataFrame:
    """``texts`` with each of their ``runs``, rarest first, as ``run`` and those before it as ``before``."""
    before = F.when(F.size(runs) <= MOST_BEFORE, F.slice(runs, F.lit(1), F.col("at"))).otherwise(F.array().cast("array<bigint>"))
    return texts.select("*", F.posexplode(runs).alias("at", "run")).withColumn("before", before)


def _sharing(keys: DataFrame, similarity: float) -> DataFrame:
    """Pairs (i, j) of different parts that share a run and may have similar lengths.

    ``keys`` has (run, before, id, part, least, most, common): the range of lengths, and how many
    runs can be common to two texts at all. A pair is found at the first run it shares. One side of each pair lies outside the part that most often
    has the run, so the members of one large part are never paired with each other.
    """
    parts = keys.groupBy("run", "part").agg(F.count("*").alias("n")).groupBy("run")
    parts = parts.agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("run", "main")
    outside = keys.join(parts, "run").where("part != main").select("run", *[F.col(c).alias(f"o_{c}") for c in ("id", "part", "least", "most", "common", "before")])
    near = (F.col("most") >= similarity * F.col("o_least")) & (F.col("o_most") >= similarity * F.col("least"))
    near &= F.least("common", "o_common") >= similarity / (1 + similarity) * (F.col("least") + F.col("o_least")) - 1e-6
    near &= ~F.arrays_overlap("before", "o_before")
    return outside.join(keys, "run").where((F.col("part") != F.col("o_part")) & near).select(F.least("id", "o_id").alias("i"), F.greatest("id", "o_id").alias("j")).distinct()


def _beside_core(alike: DataFrame) -> DataFrame:
    """Pairs (i, j) of a text and the one that consists most of crowded runs, for each crowded run.

    Copies of one text that were changed in different places differ more from each other than from
    what they have in common. The text nearest to that links most of them with one comparison each.
    """
    runs = alike.select("id", "part", (F.col("runs") - F.col("crowded")).alias("own"), F.explode("common").alias("run"))
    core = runs.groupBy("run").agg(F.min(F.struct("own", "id", "part")).alias("core"))
    return runs.join(core, "run").where(F.col("part") != F.col("core.part")).select(F.col("id").alias("i"), F.col("core.id").alias("j")).distinct()


def _late_links(grouped: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components with similar texts that agree on a pick.

    Texts are first compared with the core of what they share, which leaves few components apart.
    Between these every similar pair is looked for. Similar texts share
    one of their rarest runs, of which each needs only as many as it may have unmatched, and one
    more. Texts that share a run of few texts are paired. If all they share is crowded, they must
    have enough crowded runs for their lengths. Those that share only crowded runs are
    as similar as their lengths allow, so of all texts with the same crowded runs in the same
    order the shortest stands for the others: whatever resembles one of them resembles it.
    """
    picked = grouped.where("picks is not null").select("text_key", "component", F.explode("picks").alias("pick"))
    divided = picked.groupBy("pick").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("pick")
    apart = written(picked.join(divided, "pick", "left_semi").select("text_key").distinct(), "texts-apart")
    chosen = grouped.join(apart, "text_key", "left_semi").select(F.col("text_key").alias("key"), F.col("doc_id").alias("first_id"), "component")
    texts = sketched.join(chosen, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["text_key"])
    texts = written(texts.select(F.monotonically_increasing_id().alias("id"), "component", F.xxhash64("component").alias("part"), "runs", "words"), "words-apart")

    runs = texts.select("id", "words").mapInArrow(_runs_of, "id long, place int, run long")
    counts = written(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1"), "shared-runs")
    shared = runs.join(counts, "run").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "run", "place"))).alias("shared"))
    unmatched = F.col("runs") - F.ceil(similarity * F.col("runs") - 1e-9)
    needed = F.greatest(F.lit(0), unmatched + 1 - (F.col("runs") - F.size("shared"))).cast("int")  # runs of no other text come first
    crowded = lambda x: x["n"] > CROWDED
    in_order = F.array_sort(F.transform(F.filter("shared", crowded), lambda x: F.struct(x["place"], x["run"])))
    rarest = shared.join(texts.drop("words", "component"), "id").withColumn("rarest", F.slice("shared", F.lit(1), needed)).where("size(rarest) > 0")
    rarest = rarest.select(
        "id", "part", "runs", F.filter("rarest", lambda x: ~crowded(x))["run"].alias("rare"), F.filter("rarest", crowded)["run"].alias("common"),
        F.xxhash64(in_order["run"]).alias("kind"), F.size(in_order).alias("crowded"), F.size("shared").alias("shared"),
    )
    rarest = written(rarest, "rarest-runs")

    side = lambda i, s: texts.select(F.col("id").alias(i), F.col("component").alias(s), F.col("words").alias(f"{s}_words"))
    similar = lambda pairs: _similar(pairs.join(side("i", "a"), "i").join(side("j", "b"), "j"), similarity)
    links = written(similar(_beside_core(rarest.where("size(common) > 0"))), "core-links")
    if not links.isEmpty():
        moved = components(links).select(F.xxhash64("node").alias("part"), F.xxhash64("component").alias("joined"))
        rarest = rarest.join(moved, "part", "left").withColumn("part", F.coalesce("joined", "part")).drop("joined")
        rarest = written(rarest, "rarest-runs")
    pairs = _sharing(_one_by_one(rarest, "rare").select("run", "before", "id", "part", F.col("runs").alias("least"), F.col("runs").alias("most"), F.col("shared").alias("common")), similarity)

    alike = rarest.where("size(common) > 0")
    kinds = alike.groupBy("kind").agg(
        F.min(F.struct("runs", "id", "part")).alias("shortest"), F.max("runs").alias("most"), F.max_by("common", F.size("common")).alias("common"), F.first("crowded").alias("crowded"),
        F.when(F.min("part") == F.max("part"), F.min("part")).otherwise(F.col("kind")).alias("part"),
    )
    kinds = written(kinds, "kinds")
    near = _sharing(_one_by_one(kinds, "common").select("run", "before", F.col("kind").alias("id"), "part", F.col("shortest.runs").alias("least"), "most", F.col("crowded").alias("common")), similarity)
    near = near.union(near.select("j", "i")).union(kinds.select("kind", "kind")).toDF("kind", "other")
    near = near.join(kinds.select(F.col("kind").alias("other"), "shortest"), "other")
    fits = F.least("runs", "shortest.runs") >= similarity * F.greatest("runs", "shortest.runs")
    pairs = pairs.union(alike.join(near, "kind").where((F.col("part") != F.col("shortest.part")) & fits).select("id", "shortest.id"))
    return links.union(similar(written(pairs.toDF("i", "j").distinct(), "pairs-apart")))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): (doc_id, text_key, class_id, kept).

    Texts are linked if their aligned similarity reaches ``similarity``; equal texts always
    belong together, NULL ones too. ``class_id`` is the smallest doc_id of all texts linked
    directly or through others, and ``kept`` marks the row that has it. Rows that repeat both
    id and text are kept or dropped together. Texts without words equal only their own copies.

    Copies take part once. Of the texts that agree on a pick, each is compared with one of them,
    a different one for every pick and for every two neighbouring picks. That links most texts
    with few comparisons, but not those whose common picks lie in a passage that unlike texts
    share too; ``_late_links`` finds these. Similar texts miss each other in all picks about once in
    ten thousand times.
    """
    text = F.col("text").cast("string")
    sketch = F.arrow_udf(_sketch, "runs int, picks array<long>, words binary")
    sketched = docs.select("doc_id", F.coalesce(text_key(text), F.lit(b"")).alias("text_key"), sketch(F.coalesce(text, F.lit(""))).alias("s"))
    sketched = written(sketched.select("doc_id", "text_key", "s.*"), "sketches")
    texts = sketched.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("runs").alias("runs"), F.first("picks").alias("picks"))
    texts = written(texts, "distinct-texts")

    pick = lambda i: F.col("picks")[i % SKETCHES]
    keys = F.array(*[pick(i) for i in range(SKETCHES)], *[F.xxhash64(pick(i), pick(i + 1), F.lit(i)) for i in range(SKETCHES)])
    members = texts.where("picks is not null").select("text_key", "doc_id", "runs", F.explode(keys).alias("pick"))
    me = F.struct(F.xxhash64("text_key", "pick"), "text_key", "doc_id", "runs")
    chosen = members.groupBy("pick").agg(F.count("*").alias("n"), F.min(me).alias("other")).where("n > 1").select("pick", "other")
    chosen = written(chosen, "chosen-texts")
    other = {c: F.col("other")[c] for c in ("text_key", "doc_id", "runs")}
    close = F.least("runs", other["runs"]) >= similarity * F.greatest("runs", other["runs"])
    forward = F.col("text_key") < other["text_key"]
    pairs = (
        members.join(chosen, "pick")
        .where((F.col("text_key") != other["text_key"]) & close)
        .select(*[F.when(forward, x).otherwise(y).alias(n) for n, x, y in (
            ("a", F.col("text_key"), other["text_key"]), ("a_id", F.col("doc_id"), other["doc_id"]),
            ("b", other["text_key"], F.col("text_key")), ("b_id", other["doc_id"], F.col("doc_id")),
        )])
        .distinct()
    )
    pairs = written(pairs, "candidate-pairs")
    side = lambda s: sketched.select(F.col("text_key").alias(s), F.col("doc_id").alias(f"{s}_id"), F.col("words").alias(f"{s}_words"))
    both = pairs
    for s in ("a", "b"):
        words = side(s)
        both = both.join(words, (both[s] == words[s]) & both[f"{s}_id"].eqNullSafe(words[f"{s}_id"])).drop(words[s]).drop(words[f"{s}_id"])

    found = components(_similar(both, similarity)).withColumnsRenamed({"node": "text_key"})
    grouped = texts.join(found, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    grouped = written(grouped, "grouped-texts")
    more = written(_late_links(grouped, sketched, similarity), "late-links")
    if not more.isEmpty():
        joined = components(more).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        grouped = grouped.join(joined, "component", "left").withColumn("component", F.coalesce("joined", "component"))
    smallest = written(grouped.groupBy("component").agg(F.min("doc_id").alias("class_id")), "classes")
    classes = written(grouped.join(smallest, "component").select("text_key", "class_id"), "text-classes")
    return sketched.select("doc_id", "text_key").join(classes, "text_key").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and which document stands for it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "class_id", "kept")
