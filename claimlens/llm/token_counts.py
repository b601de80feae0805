"""Token counts at every prefix of a text, so that cuts and budgets need no second encoding.

The tokenizer splits a text into words and merges each word's bytes by rank. The last token of a
word's prefix is the only one that both ends there and stands next to the last token of what
precedes it without being merged differently. One pass over a word therefore gives the count at
each of its prefixes, and the counts of a text are those of its words, one after another. Many
words take that pass together, as arrays.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.tables import new_folder
from claimlens.llm.text import chunks
from claimlens.sources.tables import read_table

WORD_END = "</w>"
# Pieces between white space that a worker remembers before it starts again.
REMEMBERED = 400_000
# Pieces that are counted together, and bytes of text that are looked at together.
TOGETHER = 20_000
SLICE = 1 << 20
# Pairs of tokens that a worker remembers (a power of two); a newer pair takes an older one's place.
PAIRS = 1 << 20
# Neither composition nor a token reaches across this white space.
_PIECES = regex.compile(r"[^\x20\x09-\x0D]*[\x20\x09-\x0D]*")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PrefixCounter:
    """Counts tokens at every prefix for a byte-pair tokenizer that marks word ends.

    ``definition`` is the text of its JSON file. Words are composed (NFC) and lower-cased before
    they are merged, and white space is dropped. A character written as several code points
    changes the count at its last one. Tokens are numbered from 1; 0 is the beginning of a word.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        steps = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing byte-pair tokenizer with marked word ends")
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = regex.compile("|".join(special) if special else r"(?!)")
        self.library = Tokenizer.from_str(definition)
        self.low: dict[str, str] = {}
        self.unfinished: dict[str, int] = {}
        self.known_pieces: dict[str, bytes] = {}
        self.known_pairs = np.full(PAIRS, -1, np.int64)

        self.ranks = {(a, b): i for i, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        number = {token: i for i, token in enumerate(model["vocab"], 1)}
        self.size = len(number) + 1
        keys = np.array([number[a] * self.size + number[b] for a, b in self.ranks] + [self.size**2], np.int64)
        self.merge_rank = np.argsort(keys)
        self.merge_key = keys[self.merge_rank]
        # The two tokens that are merged last into each token, and the merge's rank; -1 for a single byte.
        self.first, self.second, self.rank = (np.full(self.size, x, np.int64) for x in (0, 0, -1))
        reachable = []
        for token, i in number.items():
            stem = token.removesuffix(WORD_END)
            tokens, latest = self.merge([*stem[:-1], stem[-1] + token[len(stem) :]] if stem else [])
            if tokens == [token]:  # no text has a token whose bytes are merged otherwise
                reachable.append((stem, token != stem, i))
                if latest:
                    self.first[i], self.second[i], self.rank[i] = number[latest[0]], number[latest[1]], latest[2]
        self._plant(reachable)

    def _plant(self, tokens: list[tuple[str, bool, int]]) -> None:
        """Build the tree that leads from byte to byte to the tokens (letters, whether a word ends, number)."""
        value = {letter: b for b, letter in enumerate(_byte_letters())}
        steps: dict[tuple[int, int], int] = {}
        ends = []
        for stem, closed, i in tokens:
            node = 0
            for letter in stem:
                node = steps.setdefault((node, value[letter]), len(steps) + 1)
            ends.append((int(closed), node, i))
        used = sorted({b for _, b in steps})
        self.kind = np.zeros(256, np.int64)
        self.kind[used] = np.arange(1, len(used) + 1)
        self.next = np.zeros((len(steps) + 1, len(used) + 1), np.int32)
        node, byte = np.array(list(steps)).T
        self.next[node, self.kind[byte]] = list(steps.values())
        self.token = np.zeros((2, len(steps) + 1), np.int64)  # within a word, at its end
        closed, node, i = np.array(ends).T
        self.token[closed, node] = i

    def merge(self, symbols: list[str]) -> tuple[list[str], tuple[str, str, int] | None]:
        """Tokens of a run of symbols, merged by rank, and the last merge with its rank."""
        latest = None
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            latest = symbols[at], symbols[at + 1], rank
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols, latest

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`_stay_apart`, remembered."""
        pair = left * self.size + right
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - PAIRS.bit_length())).astype(np.int64)
        known = self.known_pairs[slot]
        found = (known & 1).astype(bool)
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            found[new] = self._stay_apart(left[new], right[new])
            self.known_pairs[slot[new]] = pair[new] << 1 | found[new]
        return found

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of two tokens next to each other gives these two again.

        Goes back through the merges of both, the latest first. At any time the two symbols at the
        border must not be merged with each other before one of them is merged with its other
        neighbour; of equal merges the left one comes first.
        """
        out, rows = np.ones(len(left), bool), np.arange(len(left))
        until = np.full(len(left), len(self.ranks))
        while len(rows):
            pair = left * self.size + right
            at = np.searchsorted(self.merge_key, pair)
            merged = (self.merge_key[at] == pair) & (self.merge_rank[at] < until)
            out[rows[merged]] = False
            a, b = self.rank[left], self.rank[right]
            on = ~merged & ((a >= 0) | (b >= 0))
            rows, left, right, a, b = rows[on], left[on], right[on], a[on], b[on]
            back = a > b  # equal ranks are undone on the right, where they came later
            left, right = np.where(back, self.second[left], left), np.where(back, right, self.first[right])
            until = np.where(back, a, b + 1)
        return out

    def _tokens_in(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where in the words tokens could stand (start, end, token): first those within a word, then those at its end."""
        size = ends - starts
        here = np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
        limit, node, length = np.repeat(ends, size), np.zeros(len(here), np.int64), 0
        kinds = self.kind[data]
        found: list[list[tuple[np.ndarray, ...]]] = [[], []]
        while len(here) or not length:
            node = self.next[node, kinds[here + length]]
            length += 1
            for tokens, out in zip(self.token, found):
                token = tokens[node]
                some = np.flatnonzero(token)
                out.append((here[some], here[some] + length, token[some]))
            on = (node > 0) & (here + length < limit)
            here, limit, node = here[on], limit[on], node[on]
        return [tuple(np.concatenate(x) for x in zip(*out)) for out in found]

    def _word_counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of the prefix of a word that ends before each byte; the words lie in ``data`` one after another."""
        inner, closing = self._tokens_in(data, starts, ends)
        begin = np.zeros(len(data) + 1, np.int64)
        begin[starts] = starts
        begin = np.maximum.accumulate(begin)
        last, count, out = (np.zeros(len(data) + 1, np.int64) for _ in range(3))
        start, end, token = inner
        depth = start - begin[start]
        order = np.argsort(depth, kind="stable")
        start, end, token = start[order], end[order], token[order]
        edges = np.cumsum(np.bincount(depth)) if len(depth) else []
        for i, (a, b) in enumerate(zip([0, *edges], edges)):  # what ends at a place is settled before what starts there
            left, before = (last[start[a:b]], count[start[a:b]]) if i else (np.zeros(b - a, np.int64), np.zeros(b - a, np.int64))
            fits = self._apart(left, token[a:b])
            at = end[a:b][fits]
            last[at], count[at] = token[a:b][fits], before[fits] + 1
        start, end, token = closing
        inside = start > begin[start]
        fits = self._apart(np.where(inside, last[start], 0), token)
        out[end[fits]] = np.where(inside, count[start], 0)[fits] + 1
        return out

    def _changes(self, text: str) -> np.ndarray:
        """Change of the token count with each character of a composed, lower-cased text without special tokens."""
        if text.isascii():
            words = [m.span() for m in self.words.finditer(text)]
        else:  # what a letter is depends on the library's version of Unicode
            words = [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(text)]
        if not words:
            return np.zeros(len(text), np.int64)
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        edges = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        first, end = np.array(words).T
        counts = self._word_counts(data, edges[first], edges[end])
        for i in np.flatnonzero((data[edges[first]] == ord("'")) & (end - first > 2)):
            word = text[first[i] : end[i]]
            for n in range(2, len(word) if word[1].isalpha() else 0):  # what is shorter isn't a word yet
                if word[:n] not in self.unfinished:
                    self.unfinished[word[:n]] = len(self.library.encode(word[:n], add_special_tokens=False).ids)
                counts[edges[first[i] + n]] = self.unfinished[word[:n]]
        before = counts[edges[:-1]]
        before[first] = 0
        inside = np.zeros(len(text) + 1, np.int64)
        inside[first] += 1
        inside[end] -= 1
        return np.where(np.cumsum(inside)[:-1] > 0, counts[edges[1:]] - before, 0)

    def _plain(self, text: str, composed: bool) -> np.ndarray:
        """Change of the token count with each code point of a text without special tokens."""
        if text.isascii():
            return self._changes(text.lower())
        # Characters made of several code points are counted at their last one.
        points = list(text) if composed else regex.findall(r"\X", text)
        for p in set(points).difference(self.low):
            self.low[p] = self.library.normalizer.normalize_str(p)
        low = [self.low[p] for p in points]
        changes = self._changes("".join(low))
        if len(changes) == len(text) == len(points):
            return changes
        counts = np.append(0, np.cumsum(changes))[np.cumsum([0, *map(len, low)])]
        out = np.zeros(len(text), np.int64)
        out[np.cumsum([*map(len, points)]) - 1] = np.diff(counts)
        return out

    def _plain_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Changes of the token count within each piece, as 16-bit numbers; special tokens are text."""
        kinds: dict[int, list[str]] = {0: [], 1: [], 2: []}
        for piece in pieces:
            kinds[0 if piece.isascii() else 1 if unicodedata.is_normalized("NFC", piece) else 2].append(piece)
        found = {}
        for kind, group in kinds.items():
            changes, at = self._plain("\n".join(group), kind < 2).astype("<i2").tobytes(), 0
            for piece in group:
                found[piece] = changes[at : at + 2 * len(piece)]
                at += 2 * len(piece) + 2
        return found

    def _pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Changes of the token count within each piece between white space."""
        if not self.special.search("\n".join(pieces)):
            return self._plain_pieces(pieces)
        cuts = {}
        for piece in pieces:
            ends = [m.span() for m in self.special.finditer(piece)]
            # Until it is complete, a special token is text.
            cuts[piece] = [(piece[a : end - 1], start - a) for a, (start, end) in zip([0, *(e for _, e in ends)], ends)], piece[ends[-1][1] if ends else 0 :]
        plain = self._plain_pieces({text for parts, rest in cuts.values() for text in (*(t for t, _ in parts), rest)})
        found = {}
        for piece, (parts, rest) in cuts.items():
            out = []
            for text, before in parts:
                complete = 1 - np.frombuffer(plain[text], "<i2")[before:].sum(dtype=np.int64)
                out += [plain[text], np.array([complete], "<i2").tobytes()]
            found[piece] = b"".join([*out, plain[rest]])
        return found

    def all_changes(self, texts: list[str]) -> list[bytes]:
        """:meth:`changes` of several texts."""
        pieces, known = [_PIECES.findall(t) for t in texts], self.known_pieces
        if len(known) >= REMEMBERED:
            known.clear()
        new = list(set().union(*pieces).difference(known))
        for i in range(0, len(new), TOGETHER):
            known.update(self._pieces(new[i : i + TOGETHER]))
        return [b"".join([known[p] for p in found]) for found in pieces]

    def changes(self, text: str) -> bytes:
        """Change of the token count with each code point of ``text``, as 16-bit numbers."""
        return self.all_changes([text])[0]


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_counts(text: Column, definition: str) -> Column:
    """Struct of a text's token count (``tokens``) and the changes that lead to it (``changes``)."""

    def count(column: pa.Array) -> pa.Array:
        counter = _counter(definition)
        changes = []
        for row, to, _, _ in chunks(column, SLICE):
            changes += counter.all_changes(column[row:to].to_pylist())
        tokens = [int(np.frombuffer(c, "<i2").sum(dtype=np.int64)) for c in changes]
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(changes, pa.binary())], ["tokens", "changes"])

    return F.arrow_udf(count, "tokens long, changes binary")(F.coalesce(text.cast("string"), F.lit("")))


def longest_within(changes: Column, limit: int) -> Column:
    """Code points in the longest prefix of at most ``limit`` tokens, from stored ``changes``."""

    def find(column: pa.Array) -> pa.Array:
        out = []
        for c in column.to_pylist():
            within = np.flatnonzero(np.cumsum(np.frombuffer(c, "<i2"), dtype=np.int64) <= limit)
            out.append(int(within[-1]) + 1 if len(within) else 0)
        return pa.array(out, pa.int64())

    return F.arrow_udf(find, "long")(changes)


def index_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write and read back the prefix counts of ``docs`` (doc_id, text): (doc_id, n_bytes, tokens, changes).

    ``tokenizer`` is the path of the tokenizer's JSON file on the machine that starts the job. A
    NULL text counts as empty and has no token. Rows that repeat stay; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    size = F.coalesce(F.octet_length(F.col("text").cast("string").cast("binary")), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), prefix_counts(F.col("text"), definition).alias("p"))
    counted = counted.select("doc_id", "n_bytes", "p.*")
    path = new_folder(docs.sparkSession, "token-index")
    counted.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(counted.schema).parquet(path)


def token_budget(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Tokens of each row of ``docs``, whether they exceed ``limit``, and how much of the text fits it."""
    return index_tokens(docs, tokenizer).select(
        "doc_id", "n_bytes", F.col("tokens").alias("n_tokens"), (F.col("tokens") > limit).alias("over_limit"),
        longest_within(F.col("changes"), limit).alias("chars_within_limit"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with the tokenizer of the ``TOKENIZER_DIR`` folder by default."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_budget(read_table(spark, data_dir, "documents"), tokenizer)
