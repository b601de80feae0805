"""Ranked search against plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimlens.llm import lexical_search
from claimlens.llm.lexical_search import rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def _expected(docs, items, top=10):
    docs = [(i, _terms(t)) for i, t in docs]
    n, length = sum(bool(t) for _, t in docs), sum(sum(t.values()) for _, t in docs)
    df = Counter(w for _, t in docs for w in t)
    out = []
    for item, text in items:
        scores = []
        for i, t in docs:
            m = 25 + 75 * sum(t.values()) * n // length if length else 0
            scores.append((-sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m)) for w, k in _terms(text).items() if t[w]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 40])
def test_ranks_match_plain_scores(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "CELLS", 2000)
    rng = random.Random(4)
    words = ["Été", "été", "the", "The", "of", "x1", "ÉTÉ", "naïve", *(f"w{i}" for i in range(60))]
    text = lambda n: " ,.-"[rng.randrange(4)].join(rng.choice(words[: rng.choice([8, 68])]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 40))) for i in range(150)] + [(200, None), (201, ""), (202, "?!"), (203, "the " * 30_000), (204, "x1 of w1"), (205, "x1 of w1")]
    items = [(i, text(rng.randrange(1, 30))) for i in range(25)] + [(50, None), (51, "unknown words only"), (52, "x1 of w1 x1"), (53, "...")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == _expected(docs, items)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(some.where("false"), items).isEmpty()
    assert rank_documents(some, items.where("false")).isEmpty()


def test_shared_sums_add_up_to_every_query():
    rng = np.random.default_rng(6)
    values = rng.integers(0, 10**6, 120)
    common = rng.permutation(120)[:12].tolist()
    queries = [sorted({*common[: rng.integers(2, 12)], *rng.permutation(120)[: rng.integers(1, 90)].tolist()}) for _ in range(30)]
    sums, rest = share_sums(queries, 120)
    table = values.tolist()
    for a, b in sums:
        table.append(table[a] + table[b])
    assert [sum(table[i] for i in r) for r in rest] == [int(values[q].sum()) for q in queries]
    assert len(sums) + sum(map(len, rest)) < 0.7 * sum(map(len, queries))
