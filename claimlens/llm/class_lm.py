"""Class-based n-gram scores: words are grouped by exchange clustering, and a text's probability
is the product of class transitions and of words given their class.

The most frequent words are clustered one by one, together with groups of all other words by
ending; each of them is called a unit. The classes of these units are the core. Then every other
word of the training texts, however rare, moves to the class that explains best which classes
stand before and after it. Only a word that the training texts don't hold stays with its ending.

The number of different words is unbounded, so they are never gathered: words are dealt to hash
buckets, where each gets its count and its class, and these return to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as counted

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructType

from claimlens.llm.language import held_out
from claimlens.llm.tables import written
from claimlens.llm.text import SPACED, Words, chunks, find_words, hash_words, mix
from claimlens.sources.tables import read_table

# Units 0 to ENDINGS - 1 are groups of rare words by their last bytes, ENDINGS is the end of a
# text, the rest are frequent words.
ENDINGS, FREQUENT = 127, 384
UNITS = ENDINGS + 1 + FREQUENT
SMOOTHING = 0.1


def _units(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(unit, hash) of each word; the lowest byte of a rare word's hash is its unit."""
    hashes = hash_words(words)
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends, 2) - 2], 0)
    units = (last * 256 + before) * 40503 % 65521 % ENDINGS
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        units = np.where(frequent[at] == hashes, ENDINGS + 1 + at, units)
    return units, hashes & ~np.uint64(0xFF) | units.astype(np.uint64) & np.uint64(0xFF)


def _with_ends(units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The units of all texts with the end of a text after each."""
    return np.insert(units, first[1:], ENDINGS)


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of the one column of ``texts``, at most FREQUENT, sorted.

    A word counts in a run of texts where it makes up a few thousandths of a percent or more,
    which holds almost everywhere for the words that matter here.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, int] = {}
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                word, n = np.unique(hash_words(find_words(data, offsets, SPACED)), return_counts=True)
                often = n >= max(1, n.sum() >> 14)
                for w, k in zip(word[often].view(np.int64).tolist(), n[often].tolist()):
                    total[w] = total.get(w, 0) + k
            if len(total) > 200_000:
                total = dict(sorted(total.items(), key=lambda x: -x[1])[:50_000])
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counts = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()["word"].to_numpy(np.int64)
    return np.sort(top.view(np.uint64))


def bigram_counts(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one; a text starts as after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                words = find_words(data, offsets, SPACED)
                line = np.concatenate([[ENDINGS], _with_ends(_units(words, frequent)[0], words.first)])
                total += np.bincount(line[:-1] * UNITS + line[1:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    rows = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(UNITS * UNITS)
    table[rows["pair"]] = rows["n"]
    return table.reshape(UNITS, UNITS)


def exchange_clusters(pairs: np.ndarray, classes: int, rounds: int | None = None) -> np.ndarray:
    """Class of each unit, found by moving one unit at a time to the class that fits it best.

    The measure is the likelihood of the class bigram model, the sum of n log n over class pairs
    less twice that over classes. Units start dealt out by frequency; ends stay alone in class 0.
    Ends when no unit moves any more, or after ``rounds`` if given.
    """
    size = len(pairs)
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    order = [u for u in np.argsort(-pairs.sum(0), kind="stable") if u != ENDINGS]
    group = np.zeros(size, np.int64)
    for i, u in enumerate(order):
        group[u] = 1 + i % (classes - 1)
    member = np.eye(classes)[group]
    between = member.T @ pairs @ member
    for _ in counted() if rounds is None else range(rounds):
        moved = 0
        for u in order:
            old = group[u]
            right, left, self_pair = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            right[old] -= self_pair
            left[old] -= self_pair
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= self_pair
            gain = (xlogx(between + right) - xlogx(between)).sum(1) + (xlogx(between + left[:, None]) - xlogx(between)).sum(0)
            diagonal = np.diag(between)
            gain += xlogx(diagonal + right + left + self_pair) - xlogx(diagonal + right) - xlogx(diagonal + left) + xlogx(diagonal)
            for axis, own in ((1, right), (0, left)):
                total = between.sum(axis)
                gain -= xlogx(total + own.sum() + self_pair) - xlogx(total)
            gain[0] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            between[new] += right
            between[:, new] += left
            between[new, new] += self_pair
            member[u, old], member[u, new], group[u] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return group


def class_moves(between: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each other one, from their bigram counts."""
    classes = len(between)
    back = (between.sum(0) + 1) / (between.sum() + classes)
    return np.log10((between + back * classes) / (between.sum(1, keepdims=True) + classes))


def best_classes(word: np.ndarray, before: np.ndarray, after: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The likeliest class of each word, given the classes around its occurrences.

    ``word`` is the number of each occurrence's word, in ascending order and without gaps;
    ``sizes`` has the occurrences of each class.
    """
    classes, found = len(moves), []
    number = int(word[-1]) + 1 if len(word) else 0
    share = np.log10(np.maximum(sizes, 1))
    for low in range(0, number, 1 << 15):
        high = min(number, low + (1 << 15))
        cut = slice(*np.searchsorted(word, [low, high]))
        cell = (word[cut] - low) * classes
        left, right = (np.bincount(cell + near[cut], minlength=(high - low) * classes).reshape(-1, classes) for near in (before, after))
        fit = left @ moves + right @ moves.T - left.sum(1, keepdims=True) * share
        fit[:, (sizes == 0) | (np.arange(classes) == 0)] = -np.inf
        found.append(fit.argmax(1))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def classed_texts(rows: DataFrame, frequent: np.ndarray, pairs: np.ndarray, group: np.ndarray, classes: int, buckets: int) -> DataFrame:
    """The class of every word of ``rows`` (doc_id, learn, text), learned from those marked ``learn``.

    ``pairs`` has the units' bigram counts there, and ``group`` their classes.

    Returns for each row: doc_id, learn, tokens and known tokens (an end counts as one), the sum of
    their log10(count + smoothing), and ``classes`` with one byte for each token. One more row has
    ``types``: the number of different rare words known in each class.

    Words travel packed by run of texts and bucket. The order of a run's words among its buckets
    travels beside them, so that classes and counts return without any text's key.
    """
    seen = pairs.sum(0)
    member = np.eye(classes)[group]
    between = member.T @ pairs @ member
    moves, sizes = class_moves(between), between.sum(0)
    order_type = np.uint16 if UNITS + buckets < 1 << 16 else np.uint32
    id_type = rows.schema["doc_id"].dataType
    dealt_type = StructType().add("bucket", IntegerType()).add("run", LongType()).add("ids", ArrayType(id_type))
    for name in ("learn", "line", "words", "near"):
        dealt_type.add(name, BinaryType())
    classed_type = StructType().add("bucket", IntegerType()).add("run", LongType()).add("ids", ArrayType(id_type))
    for name in ("learn", "line", "classes", "counts", "types"):
        classed_type.add(name, BinaryType())
    text_type = StructType().add("doc_id", id_type).add("learn", BooleanType()).add("tokens", LongType())
    text_type.add("known", LongType()).add("logs", DoubleType()).add("classes", BinaryType()).add("types", BinaryType())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, number = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            learn = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            lists = pa.list_(batch.column(0).type)
            for row, to, data, offsets in chunks(batch.column(2)):
                words = find_words(data, offsets, SPACED)
                units, hashes = _units(words, frequent)
                hashes = hashes[units < ENDINGS]
                line = _with_ends(units, words.first)
                near = group[line].astype(np.uint8)
                at = np.flatnonzero(line < ENDINGS)
                bucket = ((hashes >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
                line[at] = UNITS + bucket
                # The words are part of the run's number: runs that a repeated task cuts otherwise never mix.
                run = int(mix(np.array([place + number], np.uint64) + hashes.sum(dtype=np.uint64)).view(np.int64)[0])
                number += 1
                ids = batch.column(0).slice(row, to - row)
                home = [pa.array([run % buckets], pa.int32()), pa.array([run]), pa.array([ids.to_pylist()], lists)]
                packed = [np.packbits(learn[row:to]).tobytes(), line.astype(order_type).tobytes(), None, None]
                names = ["bucket", "run", "ids", "learn", "line", "words", "near"]
                yield pa.RecordBatch.from_arrays(home + [pa.array([x], pa.binary()) for x in packed], names)
                if not len(at):
                    continue
                around = np.stack([np.where(at > 0, near[at - 1], 0), near[at + 1]], 1).astype(np.uint8)
                learned = learn[row:to][words.text_of()[units < ENDINGS]]
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                parts = [np.split(x[order], cuts) for x in (bucket, learned, hashes, around)]
                out = [(int(b[0]), run, None, np.packbits(t).tobytes(), None, w.tobytes(), n.tobytes()) for b, t, w, n in zip(*parts)]
                types = [pa.int32(), pa.int64(), lists] + [pa.binary()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names)

    def classify(part: pa.Table) -> pa.Table:
        is_home = part.column("line").is_valid()
        homes, part = part.filter(is_home), part.filter(part.column("words").is_valid())
        pieces = [np.frombuffer(w, np.uint64) for w in part.column("words").to_pylist()]
        ends = np.cumsum([0] + [len(w) for w in pieces])
        words = np.concatenate(pieces + [np.zeros(0, np.uint64)])
        near = np.frombuffer(b"".join(part.column("near").to_pylist()), np.uint8).reshape(-1, 2)
        bits = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(w)) for t, w in zip(part.column("learn").to_pylist(), pieces)]
        learn = np.concatenate(bits + [np.zeros(0, np.uint8)]).astype(bool)
        order = np.argsort(words)
        new = np.diff(words[order], prepend=~words[order[:1]]) != 0
        word = np.cumsum(new) - 1  # in the order of the words
        count = np.bincount(word[learn[order]], minlength=int(new.sum()))
        own = group[(words[order][new] & np.uint64(0xFF)).astype(np.int64)]
        known = np.flatnonzero(count)
        kept = order[learn[order]]
        own[known] = best_classes(np.repeat(np.arange(len(known)), count[known]), near[kept, 0].astype(np.int64), near[kept, 1].astype(np.int64), moves, sizes)
        of_token, n_token = np.zeros(len(words), np.uint8), np.zeros(len(words), np.uint32)
        of_token[order], n_token[order] = own[word], count[word]
        columns = {
            "bucket": part.column("bucket"), "run": part.column("run"),
            "classes": pa.array([of_token[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            "counts": pa.array([n_token[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
        }
        types = pa.table({"types": pa.array([np.bincount(own[known], minlength=classes).astype(np.int64).tobytes()], pa.binary())})
        tables = [homes.select(["run", "ids", "learn", "line"]), pa.table(columns), types]
        return pa.concat_tables(_filled(t, part.schema.field("ids").type, classed_type.names) for t in tables)

    def gather(part: pa.Table) -> pa.Table:
        if part.column("run")[0].as_py() is None:
            types = sum(np.frombuffer(t, np.int64) for t in part.column("types").to_pylist())
            empty = {"doc_id": part.schema.field("ids").type.value_type, "learn": pa.bool_(), "tokens": pa.int64(), "known": pa.int64(), "logs": pa.float64(), "classes": pa.binary()}
            return pa.table({c: pa.nulls(1, t) for c, t in empty.items()} | {"types": pa.array([types.tobytes()], pa.binary())})
        is_home = part.column("line").is_valid()
        home, part = part.filter(is_home), part.filter(part.column("classes").is_valid()).sort_by("bucket")
        line = np.frombuffer(home.column("line")[0].as_py(), order_type).astype(np.int64)
        rare = np.flatnonzero(line >= UNITS)
        rare = rare[np.argsort(line[rare], kind="stable")]
        unit = np.minimum(line, UNITS - 1)
        own, count = group[unit].astype(np.uint8), seen[unit]
        own[rare] = np.frombuffer(b"".join(part.column("classes").to_pylist()), np.uint8)
        count[rare] = np.frombuffer(b"".join(part.column("counts").to_pylist()), np.uint32)
        first = np.concatenate([[0], np.flatnonzero(line == ENDINGS) + 1])
        ids = home.column("ids").combine_chunks().flatten()
        texts = len(first) - 1
        return pa.table({
            "doc_id": ids,
            "learn": np.unpackbits(np.frombuffer(home.column("learn")[0].as_py(), np.uint8), count=texts).astype(bool),
            "tokens": np.diff(first),
            "known": np.add.reduceat((count > 0).astype(np.int64), first[:-1]),
            "logs": np.add.reduceat(np.log10(count + SMOOTHING), first[:-1]),
            "classes": pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(own)]),
            "types": pa.nulls(texts, pa.binary()),
        })

    dealt = rows.select("doc_id", "learn", "text").mapInArrow(deal, dealt_type)
    return dealt.groupBy("bucket").applyInArrow(classify, classed_type).groupBy("run").applyInArrow(gather, text_type)


def _filled(table: pa.Table, ids: pa.DataType, names: list[str]) -> pa.Table:
    """``table`` with all columns of ``names``, NULL where it lacks one."""
    types = {"bucket": pa.int32(), "run": pa.int64(), "ids": ids}
    columns = [table.column(c).cast(types.get(c, pa.binary())) if c in table.column_names else pa.nulls(len(table), types.get(c, pa.binary())) for c in names]
    return pa.table(columns, names=names)


def class_bigrams(texts: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one in the one column ``texts``, a byte for each token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            for _, _, data, _ in chunks(batch.column(0)):
                line = np.concatenate([[0], data.astype(np.int64)])  # texts end with class 0 and start after it
                total += np.bincount(line[:-1] * classes + line[1:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    rows = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(classes * classes)
    table[rows["pair"]] = rows["n"]
    return table.reshape(classes, classes)


def score(docs: DataFrame, learn: str, classes: int = 48, bucket_words: int = 1_500_000) -> DataFrame:
    """Log10 probabilities of every row's text, under word counts alone and under the class model.

    ``docs`` has doc_id, text and the boolean column named by ``learn``. A NULL text is empty: a
    single end. ``bucket_words`` is the number of rare words one task adds up at a time, and
    ``classes`` is at most 256.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(learn), F.lit(False)).alias("learn"), text.alias("text"))
    training = rows.where("learn").select("text")
    frequent = frequent_words(training)
    pairs = bigram_counts(training, frequent)
    share = max(0.02, rows.agg(F.avg(F.col("learn").cast("int"))).first()[0] or 0)
    buckets = 1 + int(pairs[:, :ENDINGS].sum() / share / bucket_words)
    group = exchange_clusters(pairs, classes)
    found = written(classed_texts(rows, frequent, pairs, group, classes, buckets), "word-classes")
    texts, packed = found.where("types is null"), found.where("types is not null").select("types").first()
    types = np.frombuffer(packed[0], np.int64) if packed else np.zeros(classes, np.int64)
    between = class_bigrams(texts.where("learn").select("classes"), classes)
    seen = pairs.sum(0)
    tokens, distinct = int(pairs.sum()), int(types.sum()) + int((seen[ENDINGS:] > 0).sum())
    units = np.flatnonzero(seen[ENDINGS + 1 :]) + ENDINGS + 1
    types = types + np.bincount(group[units], minlength=classes)
    # Each class but that of ends leaves room for one unknown word.
    moves = class_moves(between) - np.log10(between.sum(0) + SMOOTHING * (types + 1))

    @F.arrow_udf("double")
    def along(column: pa.Array) -> pa.Array:
        sums = [np.zeros(0)]
        for _, _, data, offsets in chunks(column):
            line = np.concatenate([[0], data.astype(np.int64)])
            sums.append(np.add.reduceat(moves[line[:-1], line[1:]], offsets[:-1]))
        return pa.array(np.concatenate(sums))

    normaliser = float(np.log10(tokens + SMOOTHING * (distinct + 1)))
    return texts.select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("tokens") * normaliser).alias("base_score"),
        (F.col("logs") + along("classes")).alias("score"),
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document's text, learned from nine tenths of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn("learn", ~held_out(F.col("doc_id"), 10, 0))
    return score(docs, "learn").withColumn("held_out", held_out(F.col("doc_id"), 10, 0))
