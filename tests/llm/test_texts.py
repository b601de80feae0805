"""Operators on single texts: language, toxicity, quality and class-based scores."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import class_lm, language, quality, toxicity

ENGLISH = "the cat sat on the mat and the dog ran to the house with the red door"
GERMAN = "der hund lief schnell durch das große haus und die katze schlief auf dem dach"
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"{ENGLISH} {i}", "en", "x") for i in range(20)] + [(i, f"{GERMAN} {i}", "de", "x") for i in range(20, 40)]
    odd = [(40, None, None, None), (41, "", "en", None), (42, "12 !?", None, None), (None, ENGLISH, None, None), (0, f"{ENGLISH} 0", "en", "x"), (43, ENGLISH * 2000, None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA).cache()


def test_language(spark, docs):
    model = language.learn(docs)
    found = docs.select("doc_id", "text", language.identify(spark, model, F.col("text")).alias("f")).collect()
    assert len(found) == 46
    for r in found:
        expected = "und" if not re.search("[a-z]", r.text or "") else "de" if "hund" in r.text else "en"
        assert r.f.lang == expected and 0 <= r.f.score <= 1
    assert language.learn(docs.where("false")).languages == []
    assert docs.select(language.identify(spark, language.learn(docs.where("false")), F.col("text")).alias("f")).where("f.lang != 'und'").isEmpty()


def _within_one_edit(word, term):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    if len(term) < toxicity.START:
        return distance(word, term)
    return min(distance(word[:n], term) for n in range(len(word) + 1))


def test_automaton_agrees_with_edit_distance():
    terms = [b"git", b"idiot", b"scum", b"worthles"]
    trie, starts = toxicity.build_trie(terms), toxicity.possible_starts(terms)
    rng = np.random.default_rng(1)
    words = [bytes(rng.choice(list(b"idotscumwrhle"), rng.integers(1, 11))) for _ in range(500)]
    for term in terms:
        for _ in range(300):
            w = bytearray(term)
            i, kind = rng.integers(len(w)), rng.integers(3)
            w[i : i + (kind > 0)] = b"" if kind == 1 else bytes([rng.choice(list(b"xyzid"))])
            words.append(bytes(w) + b"s" * rng.integers(3))
    for word in words:
        edits = [e for t in terms if (e := _within_one_edit(word, t)) <= (len(t) >= toxicity.FUZZY)]
        hit = toxicity.closest_term(word, trie, terms)
        assert (hit and hit[1]) == (min(edits) if edits else None), word
        if hit:
            assert starts[toxicity._slot(np.frombuffer(word[:4].ljust(4, b"\0"), "<u4"))[0]], word


def test_toxicity_learns_terms_and_discounts_quotation(spark):
    # Made-up texts: the insults stand in different places of half of them.
    rows = [(i, f"{ENGLISH} {i} word{i % 7} idiot {ENGLISH}" if i % 2 else f"{ENGLISH} {i} word{i % 7}", i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.select("doc_id", "toxic"))
    assert model.terms == [b"idiot"]
    texts = ["you idiot", "you idoit idiots", "you idjot", 'he said "you idiot" again', "a kind word", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r.s for r in found.coalesce(1).select(toxicity.toxicity(spark, model, F.col("text")).alias("s")).collect()]
    assert scores[0] > 0.9 and scores[1] > 0.9 and 0.3 < scores[2] < scores[0] and scores[3] < scores[2] and scores[4:] == [0, 0, 0]
    assert toxicity.learn(table, table.select("doc_id", "toxic").where("toxic = 0")).terms == []


def test_toxicity_learns_short_terms_and_those_after_one_word(spark):
    # Made-up texts: one insult always follows the same word, the other has three letters.
    insults = ["you zorbik", "git"]
    rows = [(i, f"{ENGLISH} you see {insults[i // 2 % 2]} {GERMAN.split()[i // 4 % 15]} {i} {ENGLISH} gitter" if i % 2 else f"{ENGLISH} you {i} gitter", i % 2) for i in range(160)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.select("doc_id", "toxic"))
    texts = spark.createDataFrame([(t,) for t in ("you zorbik!", "what a git", "gitter", "gi", "you see")], "text string")
    scores = [r.s for r in texts.coalesce(1).select(toxicity.toxicity(spark, model, F.col("text")).alias("s")).collect()]
    assert scores[0] > 0.9 and scores[1] > 0.9 and scores[2:] == [0, 0, 0]


def _plain_kneser_ney(texts, order=5, symbols=4096):
    """Log2 probability of a character after the ones before it, straight from the definition."""
    counts = {order: Counter(("    " + t)[i : i + order] for t in texts for i in range(len(t)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    following = {k: {} for k in counts}
    for k, table in counts.items():
        n1, n2, n3, n4 = (sum(n == i for n in table.values()) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        raw = [1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)]
        less = [min(max(d, 0.1), i) for i, d in enumerate(raw, 1)]
        for g, n in table.items():
            following[k].setdefault(g[:-1], {})[g[-1]] = (n, less[min(n, 3) - 1])

    def p(gram):
        if not gram:
            return 1 / symbols
        seen = following[len(gram)].get(gram[:-1])
        if not seen:
            return p(gram[1:])
        n, d = seen.get(gram[-1], (0, 0))
        return (n - d + sum(d for _, d in seen.values()) * p(gram[1:])) / sum(n for n, _ in seen.values())

    return lambda text: 2 ** (-sum(math.log2(p(("    " + text)[i : i + order])) for i in range(len(text))) / max(1, len(text)))


@pytest.mark.parametrize("common", [1 << 22, 50])
def test_perplexity_matches_a_plain_model(spark, monkeypatch, common):
    """Also where most n-grams are rare enough to be joined."""
    monkeypatch.setattr(quality, "COMMON", common)
    monkeypatch.setattr(quality, "HELD", 100)
    trusted = [ENGLISH, ENGLISH[10:50], GERMAN, "кошка сидит на окне и смотрит на птиц", "a"]
    texts = trusted + ["the dog sat on the red cat", "ншщц ъэжх фыъщ", "", "große katze", "zzzz"]
    rows = spark.createDataFrame([(i, t, i < len(trusted)) for i, t in enumerate(texts)], "id int, text string, trusted boolean")
    found = {r.id: (r.length, r.perplexity) for r in quality.perplexity(rows.select("id", "text"), quality.count_ngrams(rows)).collect()}
    plain = _plain_kneser_ney(trusted)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i][0] == len(text) and found[i][1] == pytest.approx(plain(text), rel=1e-4)


def test_quality_rejects_noise_of_any_script(spark, docs):
    # The noise is made up: capitals and signs, and Cyrillic letters in no order.
    russian = [(200 + i, f"кошка сидит на окне и смотрит на птиц {i}", "ru", "x") for i in range(9)]
    noise = [(100, "X!! QQ## ZZZ@@ KKK!!", "en", "bad"), (101, "ншщц ъэжх фыъщ ёцкгз", "ru", "bad")]
    rows = docs.union(spark.createDataFrame(russian + noise, SCHEMA)).withColumn("good", F.lit(1)).withColumn("trusted", F.lit("?"))
    good = rows.where("score = 'x'").select("doc_id", F.lit(1).alias("text"))
    found = quality.judge(rows, good, low=0.0, high=1.0).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert len(found) == rows.count() and kept[1] and kept[25] and kept[203] and not any(kept[i] for i in (40, 41, 100, 101))
    assert quality.judge(docs.where("false"), good).count() == 0
    assert {r.doc_id for r in quality.judge(docs, good.where("false")).where("not kept").collect()} == {40, 41}


def test_class_scores_match_plain_counts(spark, docs):
    found = class_lm.score(docs.withColumn("learn", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))), "learn", bucket_words=50).collect()
    texts = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + [None]) for r in docs.collect()]
    counts = Counter(w for i, t in texts if i is None or i % 3 for w in t)
    n = sum(counts.values())
    expected = sorted((len(t), sum(counts[w] > 0 for w in t), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in t), 4)) for _, t in texts)
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected


def test_rare_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    """Also words that are clustered by no one but their neighbours; scores equal plain counts."""
    monkeypatch.setattr(class_lm, "FREQUENT", 22)
    rng = np.random.default_rng(1)
    names = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(400)]  # made up for the test
    things, deeds = names[:200], names[200:]
    pick = np.where(rng.random((3, 1000)) < 0.5, rng.integers(0, 10, (3, 1000)), rng.integers(10, 200, (3, 1000)))
    lines = [f"the {things[a]} will {deeds[b]} the {things[c]}" for a, b, c in pick.T]
    docs = spark.createDataFrame([(str(i), t, i % 10 > 0) for i, t in enumerate(lines)], "doc_id string, text string, learn boolean")
    frequent = class_lm.frequent_words(docs.where("learn").select("text"))
    pairs = class_lm.bigram_counts(docs.where("learn").select("text"), frequent)
    rows = class_lm.classed_texts(docs, frequent, pairs, class_lm.exchange_clusters(pairs, 8), 8, 3).where("types is null").collect()
    of = {w: c for r in rows for w, c in zip(lines[int(r.doc_id)].split(), r.classes)}
    train = [[None] + lines[i].split() + [None] for i in range(1000) if i % 10]
    count = Counter(w for t in train for w in t[1:])
    assert len(rows) == 1000 and len(count) > 350
    assert not {of[w] for w in things if count[w]} & {of[w] for w in deeds if count[w]}
    of[None] = 0
    moves = Counter((of[a], of[b]) for t in train for a, b in zip(t, t[1:]))
    size, types = Counter(of[w] for w in count.elements()), Counter(of[w] for w in count)
    total = sum(size.values())
    for r in class_lm.score(docs, "learn", 8, 700).collect():
        words, expected = [None] + lines[int(r.doc_id)].split() + [None], 0
        for a, b in zip(words, words[1:]):
            a, c = of[a], of[b]
            back = (size[c] + 1) / (total + 8)
            expected += math.log10((moves[a, c] + 8 * back) / (size[a] + 8) * (count[b] + 0.1) / (size[c] + 0.1 * (types[c] + (c > 0))))
        assert r.score == pytest.approx(expected)


def test_class_scores_without_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b", False), (2, None, False)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in class_lm.score(rows, "learn").collect()}
    assert [(found[i].n_tokens, found[i].n_known, found[i].train_tokens) for i in (1, 2)] == [(3, 0, 0), (1, 0, 0)]
    assert all(math.isfinite(r.score) for r in found.values())
    assert class_lm.score(rows.where("false"), "learn").count() == 0


def test_exchange_never_lowers_the_likelihood():
    rng = np.random.default_rng(0)
    pairs = rng.poisson(0.3, (class_lm.UNITS, class_lm.UNITS)).astype(float)
    half = np.arange(class_lm.UNITS) % 2
    pairs += 5 * (half[:, None] != half)  # two kinds of words that alternate

    def likelihood(group):
        m = np.eye(group.max() + 1)[group]
        n = m.T @ pairs @ m
        log = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return log(n) - log(n.sum(0)) - log(n.sum(1))

    steps = [likelihood(class_lm.exchange_clusters(pairs, 4, rounds)) for rounds in range(4)]
    assert steps == sorted(steps) and steps[-1] > steps[0]


def test_held_out_uses_the_id_as_text(spark):
    rows = spark.range(50).select("id", language.held_out(F.col("id"), 5, 0).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
