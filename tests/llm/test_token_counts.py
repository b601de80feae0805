"""Token counts at every prefix agree with encoding that prefix."""

import os
import random

import numpy as np
import pytest

tokenizers = pytest.importorskip("tokenizers")

from claimlens.llm.token_counts import PrefixCounter, index_tokens, longest_within, token_budget

TEXTS = [
    "Hello, world's don't y'all''s 'rest 'll 'S", "<|endoftext|>abc <|startoftext|>!!<|endof", "ΑΣΣ İstanbul ẞ ǅ Ünïcode",
    "日本語のテキスト１２３ ½ ²", " a b\x85c\x1cd e　f\x00h\n", "👩‍👩‍👧 x!!!" + "a" * 70 + "-" * 70, "", " ", "Unbelievable 12345 tokenization.",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokens(path):
    library = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix_matches_the_library(path, tokens):
    with open(path, encoding="utf-8") as file:
        counter = PrefixCounter(file.read())

    def counts(text):
        return np.cumsum(np.frombuffer(counter.changes(text), "<i2")).tolist()

    for text in TEXTS:
        assert counts(text) == [tokens(text[:i]) for i in range(1, len(text) + 1)], text
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("aeinrst'S.,0 é́中") for _ in range(40))
        assert counts(text)[-1] == tokens(text), text


def test_new_words_of_many_texts_are_counted_together(path, tokens, monkeypatch):
    # Made-up words, letters at random.
    rng, passes = random.Random(5), []
    texts = [" ".join("".join(rng.choice("aeinrstlé'") for _ in range(rng.randrange(1, 12))) for _ in range(20)) for _ in range(150)]
    with open(path, encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    count = counter._word_counts
    monkeypatch.setattr(counter, "_word_counts", lambda *words: passes.append(1) or count(*words))
    changes = counter.all_changes([*texts, *TEXTS])
    assert [np.frombuffer(c, "<i2").sum() for c in changes] == [tokens(t) for t in [*texts, *TEXTS]]
    assert len(passes) <= 3


def test_budget_is_answered_from_the_index(spark, path, tokens):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, "long words " * 50_000, TEXTS[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    for r in token_budget(docs, path, limit=7).collect():
        text = rows[r.doc_id][1] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), tokens(text), tokens(text) > 7)
        cut = r.chars_within_limit
        assert tokens(text[:cut]) <= 7 and (cut == len(text) or tokens(text[: cut + 1]) > 7)
    index = index_tokens(docs, path)
    assert index.select(longest_within(index.changes, 10**9).alias("n")).groupBy().max("n").first()[0] == 550_000
    assert token_budget(docs.where("false"), path).isEmpty()
