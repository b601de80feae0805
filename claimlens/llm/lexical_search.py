"""Ranks all documents for many queries at once, computing what queries share only once.

A document's score for a query is the sum of what its terms contribute. Pairs of addends that
several queries have in common become an addend of their own, again and again, so that the sums
form a graph in which each shared part is added up once for a block of documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import written
from claimlens.llm.text import ALPHANUMERIC, chunks, find_words, hash_words
from claimlens.sources.tables import read_table

# Terms of queries that are searched for at a time; more queries take more passes.
BLOCK_TERMS = 100_000
# Cells of the table of sums that a task fills at a time.
CELLS = 4_000_000
# Terms of a query among which shared pairs are looked for; a longer query is the sum of several such parts.
PART = 64


def _terms(column: pa.Array, vocabulary: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: number of terms of each, and (text, term, occurrences), ordered by text.

    A term is its place in the sorted ``vocabulary`` of hashes, others being left out, or its hash.
    """
    for _, _, data, offsets in chunks(column):
        words = find_words(data, offsets, ALPHANUMERIC)
        term, text = hash_words(words).view(np.int64), words.text_of()
        if vocabulary is not None:
            place = np.searchsorted(vocabulary, term)
            known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == term if len(vocabulary) else np.zeros(len(term), bool)
            term, text = place[known], text[known]
        order = np.lexsort((term, text))
        term, text = term[order], text[order]
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        yield np.diff(words.first), text[first], term[first], np.diff([*first, len(term)])


def _count_terms(rows: DataFrame, vocabulary: np.ndarray | None) -> DataFrame:
    """(id, length, terms, times) for each row of ``rows`` (id, text); the lists match."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for length, text, term, times in _terms(batch.column(1), vocabulary):
                offsets = pa.array(np.searchsorted(text, np.arange(len(length) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(length)), pa.array(length, pa.int64()), *lists], ["id", "length", "terms", "times"])
                at += len(length)

    return rows.mapInArrow(count, "id long, length long, terms array<long>, times array<long>")


def share_sums(queries: list[list[int]], addends: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Sums that queries have in common, and what is left to add for each query.

    ``queries`` are lists of different numbers below ``addends``. Sum i adds the two numbers
    given for it and is itself the number ``addends`` + i. The commonest pair of all queries is
    replaced first, as long as one occurs twice.
    """
    uses = Counter(a for q in queries for a in q)
    parts, owner = [], []
    for i, q in enumerate(queries):
        common = sorted((a for a in q if uses[a] > 1), key=lambda a: (-uses[a], a))
        for at in range(0, len(common), PART):
            parts.append(set(common[at : at + PART]))
            owner.append(i)
    counted = Counter(pair for p in parts for pair in combinations(sorted(p), 2))
    where = defaultdict(set)
    for i, p in enumerate(parts):
        for pair in combinations(sorted(p), 2):
            if counted[pair] > 1:
                where[pair].add(i)
    heap = [(-len(w), pair) for pair, w in where.items()]
    heapify(heap)
    sums: list[tuple[int, int]] = []
    while heap:
        n, pair = heappop(heap)
        a, b = pair
        now = {i for i in where.pop(pair, ()) if a in parts[i] and b in parts[i]}
        if len(now) < 2:
            continue
        if len(now) < -n:
            where[pair] = now
            heappush(heap, (-len(now), pair))
            continue
        new = addends + len(sums)
        sums.append(pair)
        beside = defaultdict(set)
        for i in now:
            parts[i] -= {a, b}
            for other in parts[i]:
                beside[other].add(i)
            parts[i].add(new)
        for other, w in beside.items():
            if len(w) > 1:
                where[other, new] = w
                heappush(heap, (-len(w), (other, new)))
    rest = [[a for a in q if uses[a] == 1] for q in queries]
    for i, p in zip(owner, parts):
        rest[i] += sorted(p)
    return sums, rest


class _Best:
    """The highest scores of one query, ties by the smaller id."""

    def __init__(self, top: int):
        self.top, self.ids, self.scores = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.top else 1
        good = np.flatnonzero(scores >= least)
        if len(good):
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.top]
            self.ids, self.scores = ids[order], scores[order]


def _search(counted: DataFrame, queries: list[tuple[int, list[int], list[int]]], weights: np.ndarray, docs: int, length: int, top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for each query."""
    addend = {pair: i for i, pair in enumerate(sorted({(t, n) for _, terms, times in queries for t, n in zip(terms, times)}))}
    term, times = np.array(sorted(addend), np.int64).reshape(-1, 2).T
    sums, rest = share_sums([[addend[pair] for pair in zip(t, n)] for _, t, n in queries], len(addend))
    numbers = [q for q, _, _ in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in numbers]
        block = max(16, CELLS // (len(addend) + len(sums) + 1))
        for batch in batches:
            for start in range(0, len(batch), block):
                part = batch.slice(start, block)
                ids, size = part.column(0).to_numpy(), part.column(1).to_numpy()
                lists = part.column(2)
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                found, n = lists.flatten().to_numpy(), part.column(3).flatten().to_numpy()
                norm = 25 + (75 * size * docs) // length
                worth = weights[found] * ((1_000_000_000 * n) // (1000 * n + 8 * norm[row]))
                table = np.zeros((len(weights), len(part)), np.int64)
                table[found, row] = worth
                present = np.zeros(len(weights), bool)
                present[found] = True
                value = [table[t] * k if p else None for t, k, p in zip(term, times, present[term])]
                for a, b in sums:
                    a, b = value[a], value[b]
                    value.append(b if a is None else a if b is None else a + b)
                for mine, parts in zip(best, rest):
                    parts = [value[p] for p in parts if value[p] is not None]
                    if parts:
                        total = parts[0].copy()
                        for p in parts[1:]:
                            total += p
                        mine.add(ids, total)
        sizes = [len(b.ids) for b in best]
        columns = [np.repeat(np.array(numbers, np.int64), sizes), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in ([b.ids for b in best], [b.scores for b in best]))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns (item_id, rank, doc_id, score); ranks start at 1, equal scores rank by doc_id, and only
    scores above 0 count, so a query without known terms has no row. Terms are runs of letters
    and digits, with A to Z lower-cased; NULL and empty texts have none. Repeated rows of either
    table are ranked like any other.

    Queries are taken in blocks of about BLOCK_TERMS terms. For each block one pass over the
    texts counts its terms, and one over these counts gives each task's best documents.
    """
    spark = docs.sparkSession
    numbered = written(items.select(F.monotonically_increasing_id().alias("query"), "item_id", F.col("text").cast("string").alias("text")), "queries")
    asked = written(_count_terms(numbered.select("query", "text"), None).where("size(terms) > 0"), "query-terms")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    blocks = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS
    found = None
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "terms", "times").collect()
        vocabulary = np.unique(np.array([t for q in queries for t in q.terms], np.int64))
        queries = [(q.id, np.searchsorted(vocabulary, q.terms).tolist(), q.times) for q in queries]
        counted = written(_count_terms(texts, vocabulary), "document-terms")
        n, length = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not n or not queries:
            continue
        frequency = np.zeros(len(vocabulary), np.int64)
        for term, df in _document_frequency(counted, len(vocabulary)).collect():
            frequency[term] = df
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        best = _search(counted, queries, weights, n, length, top)
        found = best if found is None else found.unionAll(best)
    if found is None:
        found = spark.createDataFrame([], "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def _document_frequency(counted: DataFrame, size: int) -> DataFrame:
    """(term, df) for the terms that occur, at most ``size`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], ["term", "df"])

    return counted.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most in their words."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
