"""Operators that compare or arrange many rows: duplicates, passages, vectors, archives, shards, mixtures."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import decontamination, graph, mixing, near_duplicates, sharding, vectors, web_archive


def _text(seed, n=120):
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = [_text(i) for i in range(12)]
    near = base[0].replace(base[0].split()[60], "changed", 1)
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(20, base[0], "en", "s0"), (21, near, "en", "s1"), (22, None, None, None), (23, "", "en", None), (24, "", "en", "s1"), (1, base[1], "en", "s1"), (None, base[2], None, "s2"), (25, _text(9, 30_000), "en", "s0")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (103, 101), (7, 7)]
    found = dict(graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 101: 100, 103: 100}


def test_near_duplicates(spark, docs):
    found = near_duplicates.near_duplicates(docs.select("doc_id", "text")).collect()
    assert len(found) == docs.count()
    classes = {r.doc_id: r.class_id for r in found}
    assert [classes[i] for i in (0, 20, 21, 22, 23, 24, None, 25)] == [0, 0, 0, 22, 23, 23, 2, 25]
    assert all(classes[i] == i for i in range(12))
    assert near_duplicates.near_duplicates(docs.select("doc_id", "text").where("false")).count() == 0


@pytest.mark.parametrize("passage", [160, 174])
def test_near_duplicates_beside_a_common_passage(spark, passage):
    # Made-up texts of 200 words: all share a passage, and each pair also half of the rest.
    shared, rows = _text(500, passage), []
    for i in range(150):
        rest = _text(1000 + i, 200 - passage).split()
        half = len(rest) // 2
        rows += [(2 * i, f"{shared} {' '.join(rest)}"), (2 * i + 1, f"{shared} {' '.join(rest[:half])} {_text(3000 + i, len(rest) - half)}")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(300)}


def test_near_duplicates_that_share_only_common_runs(spark):
    # Made-up texts: the shortest of them resembles all others, which are too long for each other.
    shared = _text(500, 170)
    rows = [(i, f"{shared} {_text(1000 + i, 34)}") for i in range(99)] + [(99, shared)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}


def test_alignment_needs_the_same_order():
    words = np.random.default_rng(0).integers(0, 60_000, 200).astype(np.uint16)
    assert near_duplicates.aligned_similarity(words, words, 0.8) == 1
    assert near_duplicates.aligned_similarity(words, np.roll(words, 100), 0.8) < 0.8
    assert near_duplicates.aligned_similarity(words, np.delete(words, 50), 0.8) > 0.9


def test_passages_against_plain_search(spark, docs):
    first = _text(0).split()
    items = [(1, " ".join(first[5:20])), (2, "w1"), (3, None), (4, " ".join(first[15:30]).upper()), (5, _text(99, 15)), (1, " ".join(first[5:20]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for i, t in items:
        w = (t or "").lower().split()
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at : at + 10])].add(str(i))
    expected = []
    for r in docs.collect():
        w, hit, ids = (r.text or "").split(), set(), set()
        for window, of in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= of
        expected.append((str(r.doc_id), len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()))
    for block in (3, 1000):  # a benchmark larger than a block takes several passes
        found = decontamination.find_passages(docs, table, block=block).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found) == sorted(expected)
    assert decontamination.find_passages(docs, table.where("false")).where("contaminated").isEmpty()


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(40)]
    short = rng.normal(size=5)
    rows += [(50, short.tolist()), (51, (3 * short).tolist()), (52, [*short.tolist(), 0.0, 0.0, 0.0])]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found[50] == (1, 50, True) and found[51] == (1, 50, False) and found[52] == (0, 52, True)


def test_vectors_with_few_strong_dimensions_keep_their_links(spark):
    # Most of the variance lies in a few of 256 dimensions, also that between near copies.
    rng = np.random.default_rng(6)
    scale = 1 / np.arange(1, 257)
    base = rng.normal(size=(1_500, 256)) * scale
    table = np.concatenate([base, base + rng.normal(size=base.shape) * scale * 0.25])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    linked = {(a, b) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.95, 1)))}
    rows = spark.createDataFrame([(i.to_bytes(4, "big"), v.tolist()) for i, v in enumerate(table)], "key binary, vector array<double>")
    found = {(int.from_bytes(r.a, "big"), int.from_bytes(r.b, "big")) for r in vectors.similar_pairs(rows, 0.95).collect()}
    assert found <= linked and len(found) >= 0.98 * len(linked) > 500


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    points = np.concatenate([centres[i % 40] + rng.normal(size=16) * 0.15 for i in range(400)]).reshape(-1, 16).astype(np.float32)
    points[5] = points[4]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0, None] * 8), (504, [])]
    found = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = points.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    assert sum(found[i].n_links for i in range(400)) >= 0.99 * close.sum()
    assert all(found[i].n_links <= close[i].sum() for i in range(400))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(500, 505))


def test_archives_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, None), (4, "http://a/ 4", "short"), (5, "http://a/5", "short"), (7, "http://a/7", long)]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    found = web_archive.assemble(web_archive.read_archives(spark, str(tmp_path / "warc"))).collect()
    by_page = {int(bytes(r.metadata.block).split()[1]): r for r in found}
    assert {i: r.response.type for i, r in by_page.items()} == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 7: "response"}
    assert all(bytes(by_page[i].response.block).decode() == (html or "") for i, _, html in pages if i > 2)
    assert by_page[1].response.refers_to == by_page[7].capture_id and all(r.request for r in found)


def test_assembly_of_loose_records(spark):
    records = [("r", "response", []), ("q", "request", ["r"]), ("m", "metadata", ["q"]), ("m2", "metadata", ["gone"]), ("i", "warcinfo", [])]
    found = web_archive.assemble(spark.createDataFrame(records, "record_id string, type string, concurrent_to array<string>")).collect()
    assert {(r.capture_id, r.request and r.request.record_id, r.metadata and r.metadata.record_id) for r in found} == {("r", "q", "m"), ("gone", None, "m2")}


def test_shards(spark, docs):
    found = sharding.assign_shards(docs, shards=3, cell=2).collect()
    assert len(found) == docs.count()
    slots, of_text = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        of_text[r.text_crc32, r.size].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.least_loaded([3, 9, 5, 4], 2).tolist() == [0, 0, 1, 1]
    assert sharding.assign_shards(docs.where("false")).count() == 0


def test_mixture(spark):
    rows = [(i, "a b c d", "big" if i < 800 else "small" if i < 1000 else None, "kept") for i in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, plan string")
    counts = Counter((r.source, r.doc_id) for r in mixing.mix(docs, most_repeats=1.5).collect())
    uses = Counter()
    for (source, _), n in counts.items():
        uses[source] += n
    assert uses["big"] == 800 and uses[None] in (149, 150) and 200 < uses["small"] < 300
    assert len(counts) == 1100 and max(counts.values()) == 2
    tokens = docs.groupBy("source").agg(F.count("*").alias("tokens"))
    assert mixing.find_exponent(tokens, most_repeats=8) == 0 and mixing.find_exponent(tokens, most_repeats=1) == 1
    assert mixing.mix(docs.where("false")).count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    spark.createDataFrame([(1, " ".join(_text(3).split()[10:25]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs.withColumn("found", F.lit(1))
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        columns, left = left.columns, stage(spark, left, str(tmp_path))
        sizes.append(left.count())
        assert name == "sharding" or left.columns == columns
    # Without letters: 22, 23, 24. Copies: 20, 21, a second 1 and the row without an id. With a passage: 3.
    assert sizes[:3] == [17, 13, 12] and sizes[3] >= 12 and sizes[4] == sizes[3]


def test_changed_copies_are_compared_with_their_core_first(spark, monkeypatch):
    # Made-up copies of one text, each changed in other places: like the text, but unlike each other.
    rng, text, sizes = random.Random(4), _text(600, 200).split(), {}
    rows = [(0, " ".join(text))]
    for i in range(1, 250):
        words = list(text)
        for at in rng.sample(range(10, 190, 6), 3):
            words[at] = f"e{i}"
        rows.append((i, " ".join(words)))
    write = near_duplicates.written

    def counted(df, name):
        table = write(df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "written", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and sizes["pairs-apart"] < len(rows)


def test_runs_are_sent_on_in_small_batches():
    words = np.arange(50_000, dtype=np.uint16)
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array([words.tobytes()] * 19 + [b""])], ["id", "words"])
    sent = list(near_duplicates._runs_of([batch]))
    assert sum(b.num_rows for b in sent) == 19 * 49_996 and max(b.num_rows for b in sent) <= near_duplicates.MOST_WORDS


def test_near_duplicates_match_all_pairs(spark):
    # Made-up texts that share passages of all lengths, so that many are just above or below the limit.
    rng = random.Random(8)
    passages = [_text(700 + i, 90) for i in range(3)]
    rows = []
    for i in range(260):
        words = f"{rng.choice(passages)} {_text(800 + rng.randrange(120), rng.randrange(5, 30))}".split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"e{i}"
        rows.append((i, " ".join(words)))
    texts = [near_duplicates.hash_words(near_duplicates.find_words(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]), near_duplicates.ALPHANUMERIC)) for _, t in rows]
    texts = [(t >> np.uint64(48)).astype(np.uint16) for t in texts]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.aligned_similarity(texts[i], texts[j], 0.8) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group)) and 10 < len(set(group)) < 250
