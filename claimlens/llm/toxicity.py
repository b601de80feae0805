"""Toxicity scores from a learned lexicon, matched with a Levenshtein automaton.

The lexicon holds words and word beginnings that labelled toxic texts use and clean ones don't. A
Levenshtein automaton runs through the lexicon's trie together with a word, so a misspelled
term is found as well. What a hit counts for is learned from the same labelled texts, apart for
exact and misspelled terms and for terms inside a quotation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.language import held_out
from claimlens.llm.text import ALPHANUMERIC, Words, chunks, find_words, hash_words, mix
from claimlens.sources.tables import read_table

# Terms are word beginnings of START to LONGEST bytes and whole words of fewer; from FUZZY bytes
# on, one edit is allowed.
START, LONGEST, FUZZY = 4, 8, 5
# Words around a hit that are searched for quotation marks and reporting verbs.
WINDOW = 10
REPORTING = frozenset("said says wrote writes quote quoted called dit écrit sagte schrieb dijo escribió".split())
_TABLE_BITS = 24


def build_trie(terms: list[bytes]) -> dict:
    """Nested dictionaries by byte; the key -1 holds a term's number."""
    root: dict = {}
    for number, term in enumerate(terms):
        node = root
        for byte in term:
            node = node.setdefault(byte, {})
        node[-1] = number
    return root


def closest_term(word: bytes, trie: dict, terms: list[bytes]) -> tuple[int, int] | None:
    """The term nearest to a beginning of ``word``, as (number, edits), or None; short terms are whole words.

    The automaton's state after ``depth`` letters of a term holds the edits to the word's
    beginnings of ``depth`` - 1, ``depth`` and ``depth`` + 1 letters; others are more than one
    edit away. A branch of the trie ends once all three exceed one edit. Of terms equally near,
    the longest wins, then the first.
    """
    best, letters = None, [*word[: LONGEST + 2], *[-1] * (LONGEST + 3)]
    states = [(trie, 0, 2, 0, 1)]
    while states:
        node, depth, less, same, more = states.pop()
        for byte, below in node.items():
            if byte == -1:
                edits = min(less, same, more)
                if edits <= (depth >= FUZZY) and (depth >= START or depth == len(word)):
                    rank = (edits, -depth, below)
                    best = rank if best is None or rank < best else best
                continue
            a = min(same + 1, less + (letters[depth - 1] != byte))
            b = min(more + 1, a + 1, same + (letters[depth] != byte))
            c = min(b + 1, more + (letters[depth + 1] != byte))
            if a <= 1 or b <= 1 or c <= 1:
                states.append((below, depth + 1, a, b, c))
    return best and (best[2], best[0])


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _TABLE_BITS)


def possible_starts(terms: list[bytes]) -> np.ndarray:
    """A table with the first four bytes of every word that the automaton could accept."""
    starts: set[bytes] = set()
    for term in terms:
        if len(term) < FUZZY:
            starts.add(term[:4])
            continue
        for i in range(5):
            starts.add((term[:i] + term[i + 1 :] + b"\0")[:4])
            for byte in range(256):
                starts |= {(term[:i] + bytes([byte]) + term[i + cut :])[:4] for cut in (0, 1)}
        if len(term) == FUZZY:  # its last byte may be missing or another, after four right ones
            starts |= {term[:i] + term[i + 1 :] for i in range(5)}
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_slot(np.frombuffer(b"".join(s.ljust(4, b"\0") for s in starts), "<u4"))] = True
    return table


@dataclass
class Lexicon:
    """``worth``: for (term, edits, quoted) the chance that a text with such a hit is toxic."""

    terms: list[bytes]
    worth: dict[tuple[int, int, bool], float] = field(default_factory=dict)

    def value(self, hit: tuple[int, int, bool]) -> float:
        return self.worth.get(hit, (0.5 if hit[1] else 0.9) * (0.25 if hit[2] else 1))


class Matcher:
    """Finds the lexicon's terms in the words of many texts."""

    def __init__(self, terms: list[bytes]):
        self.terms, self.trie, self.starts, self.seen = terms, build_trie(terms), possible_starts(terms), {}

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, tuple[int, int, bool]]]:
        """(text, (term, edits, quoted)) for each hit, in order."""
        words = find_words(data, offsets, ALPHANUMERIC)
        four = np.ndarray((len(words.data) - 3,), "<u4", words.data.tobytes(), strides=(1,))[words.starts]
        length = words.ends - words.starts
        four &= np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)[np.minimum(length, 4)]
        found = np.flatnonzero(self.starts[_slot(four)])
        texts = np.searchsorted(words.first, found, "right") - 1
        for i, text in zip(found.tolist(), texts.tolist()):
            word = words.data[words.starts[i] : min(words.ends[i], words.starts[i] + LONGEST + 2)].tobytes()
            if word not in self.seen:
                if len(self.seen) > 500_000:
                    self.seen.clear()
                self.seen[word] = closest_term(word, self.trie, self.terms)
            if hit := self.seen[word]:
                yield text, (*hit, _quoted(data, words, i, text))


def _quoted(data: np.ndarray, words: Words, i: int, text: int) -> bool:
    """Whether word ``i`` stands inside quotation marks or soon after a reporting verb."""
    first, last = max(words.first[text], i - WINDOW), min(words.first[text + 1] - 1, i + WINDOW)
    before = data[words.starts[first] - (words.starts[first] > 0) : words.starts[i]].tobytes().decode("utf-8", "ignore")
    after = data[words.ends[i] : words.ends[last] + 1].tobytes().decode("utf-8", "ignore")
    inside = (
        before.count('"') % 2 == 1 and '"' in after
        or before.rfind("“") > before.rfind("”") and "”" in after
        or before.rfind("«") > before.rfind("»") and "»" in after
    )
    return inside or not REPORTING.isdisjoint(before.lower().replace(",", " ").replace(":", " ").split()[-4:])


def _beginnings(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All that could be terms in the chosen words, as little-endian integers, and the word of each."""
    eight = np.ndarray((len(words.data) - 7,), "<u8", words.data.tobytes(), strides=(1,))[words.starts[chosen]]
    length = (words.ends - words.starts)[chosen]
    codes, at = [], []
    for n in range(1, LONGEST + 1):
        fits = length >= n if n >= START else length == n
        codes.append(eight[fits] & np.uint64((1 << 8 * n) - 1))
        at.append(chosen[fits])
    return np.concatenate(codes), np.concatenate(at)


def _count_beginnings(rows: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """In how many toxic and how many clean texts each word beginning occurs (code, toxic, clean)."""
    known = rows.sparkSession.sparkContext.broadcast(only)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, to, data, offsets in chunks(batch.column(0)):
                words = find_words(data, offsets, ALPHANUMERIC)
                text = words.text_of()
                _, once = np.unique(mix(hash_words(words) + text.astype(np.uint64)), return_index=True)
                toxic = labels[row:to][text[once]]
                for flag in (True, False):
                    codes, n = np.unique(_beginnings(words, once[toxic == flag])[0], return_counts=True)
                    if known.value is not None:
                        keep = np.isin(codes, known.value)
                        codes, n = codes[keep], n[keep]
                    none = np.zeros(len(n), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.view(np.int64)), pa.array(n if flag else none), pa.array(none if flag else n)], ["code", "toxic", "clean"]
                    )

    counted = rows.select("text", "toxic").mapInArrow(count, "code long, toxic long, clean long")
    return counted.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _count_neighbours(rows: DataFrame, only: np.ndarray) -> DataFrame:
    """After or before how many different words each of the given word beginnings stands (code, n).

    The side with more of them counts, so a term that always follows the same word is found as
    well. Copies of one text repeat both neighbours, so a word that only copies share counts once.
    """
    known = rows.sparkSession.sparkContext.broadcast(only)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                words = find_words(data, offsets, ALPHANUMERIC)
                # Each text's words lie between two zeros, which stand for its start and end.
                hashes = np.insert(hash_words(words).view(np.int64), np.repeat(words.first, 2)[1:-1], 0)
                codes, at = _beginnings(words, np.arange(len(words.starts)))
                keep = np.isin(codes, known.value)
                codes, at = codes[keep].view(np.int64), at[keep] + 2 * words.text_of()[at[keep]] + 1
                for after in (False, True):
                    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.full(len(codes), after)), pa.array(hashes[at + (1 if after else -1)])], ["code", "after", "word"])

    found = rows.select("text").mapInArrow(pairs, "code long, after boolean, word long").distinct()
    return found.groupBy("code", "after").agg(F.count("*").alias("n")).groupBy("code").agg(F.max("n").alias("n"))


def choose_terms(used: dict[bytes, int], least: float) -> list[bytes]:
    """The word beginnings, and short whole words, used in ``least`` or more different places.

    A beginning is lengthened while one longer form covers nine tenths of its uses, so that a
    term is as specific as its use.
    """
    terms = {b for b, n in used.items() if n >= least and len(b) < START}
    good = {b: n for b, n in used.items() if n >= least and len(b) >= START}
    longer: dict[bytes, list[bytes]] = {}
    for b in good:
        longer.setdefault(b[:-1], []).append(b)
    for b in good:
        if b[:-1] not in good:
            while more := [x for x in longer.get(b, ()) if good[x] >= 0.9 * good[b]]:
                b = max(more, key=lambda x: (good[x], x))
            terms.add(b)
    return sorted(terms)


def learn(docs: DataFrame, labels: DataFrame, sample: int = 50_000, least: int = 3, purity: float = 0.9) -> Lexicon:
    """Learn the lexicon from texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    A term occurs in ``least`` toxic texts or more, and ``purity`` of the texts with it are toxic.
    At most ``sample`` labelled rows are used, chosen by a hash of their id, which bounds what
    is broadcast. Rows with a NULL id or label are left out. Without toxic rows the lexicon is
    empty and every score is 0.
    """
    rows = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    marked = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    toxic = marked.where("toxic")
    frequent = _count_beginnings(toxic).where(F.col("toxic") >= least).select("code").toPandas()["code"].to_numpy(np.int64)
    counts = _count_beginnings(marked, np.sort(frequent.view(np.uint64))).toPandas()
    pure = counts[counts["toxic"] >= purity * (counts["toxic"] + counts["clean"])]["code"].to_numpy(np.int64)
    used = _count_neighbours(toxic, np.sort(pure.view(np.uint64))).toPandas()
    # So many toxic texts that not one of all beginnings is expected to reach them by chance.
    share = chosen.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    needed = math.log(max(2, len(counts))) / -math.log(min(max(share, 1e-6), 0.99))
    terms = choose_terms({int(c).to_bytes(8, "little", signed=True).rstrip(b"\0"): n for c, n in used.itertuples(index=False)}, max(least, needed))
    if not terms:
        return Lexicon([])

    def hit_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, found = Matcher(terms), Counter()
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for row, _, data, offsets in chunks(batch.column(0)):
                hits = set(matcher.hits(data, offsets))
                exact = {text for text, hit in hits if not hit[1]}
                for text, hit in hits:
                    if not hit[1] or text not in exact:  # a misspelled term is judged where it stands alone
                        found[(*hit, labels[row + text])] += 1
        if found:
            yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in zip(*found)), pa.array(found.values())], ["term", "edits", "quoted", "toxic", "n"])

    model = Lexicon(terms)
    hits = marked.mapInArrow(hit_texts, "term long, edits long, quoted boolean, toxic boolean, n long").groupBy("term", "edits", "quoted")
    for r in hits.agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"), F.sum("n").alias("n")).collect():
        hit = (r.term, r.edits, r.quoted)
        model.worth[hit] = (r.toxic + model.value(hit)) / (r.n + 1)
    return model


def toxicity(spark: SparkSession, model: Lexicon, text: Column) -> Column:
    """Score from 0 to 1 for each text: the worth of its gravest hit; 0 for NULL or no hit."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        matcher = Matcher(model.terms)
        for column in columns:
            scores = np.zeros(len(column))
            for row, _, data, offsets in chunks(column):
                for text, hit in matcher.hits(data, offsets):
                    scores[row + text] = max(scores[row + text], model.value(hit))
            yield pa.array(scores)

    return score(F.coalesce(text.cast("string"), F.lit(""))) if model.terms else F.lit(0.0)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
