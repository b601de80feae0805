"""Whole Arrow batches of text as numpy arrays: words, their hashes and their documents.

Texts of a batch lie one after another in a single UTF-8 buffer. The functions here find and
hash all words of that buffer at once, so no Python object is made for a word or a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20


def _byte_table(keep: str | None) -> np.ndarray:
    """Byte by byte: the lower-cased byte of a word character, 0 for a separator."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    if keep is None:
        table[[32, *range(9, 14)]] = 0
    else:
        table[[b for b in range(128) if not chr(b).isalnum()]] = 0
        if keep == "letters":
            table[48:58] = 0
    return table


# What separates words: ASCII white space only, or every ASCII character but letters and digits,
# or every ASCII character but letters.
SPACED = _byte_table(None)
ALPHANUMERIC = _byte_table("alphanumeric")
LETTERS = _byte_table("letters")


@dataclass
class Words:
    """The words of some texts: ``data`` is the lower-cased buffer, padded with 8 zero bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry closes the last text

    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes together.

    Yields (first row, row after the last, bytes, offsets of the texts in them). A NULL text
    is an empty one. A text longer than ``size`` is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """All words of the texts that ``offsets`` marks in ``data``; a word never spans two texts."""
    low = np.zeros(len(data) + 8, np.uint8)
    np.take(table, data, out=low[: len(data)])
    inside = low[: len(data) + 1] != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[inside[cut] & inside[cut - 1]]  # two texts meet without a separator
    marks = np.flatnonzero(edge)
    if len(cut):
        marks = np.sort(np.concatenate([marks, cut, cut]))
    starts, ends = marks[0::2], marks[1::2]
    return Words(low, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    eights = np.ndarray((len(words.data) - 7,), "<u8", words.data.tobytes(), strides=(1,))
    length = words.ends - words.starts
    out = mix((eights[words.starts] & _MASKS[np.minimum(length, 8)]) + np.uint64(0x9E3779B97F4A7C15))
    more, at = np.flatnonzero(length > 8), 8
    while len(more):
        part = eights[words.starts[more] + at] & _MASKS[np.minimum(length[more] - at, 8)]
        out[more] = mix(out[more] * np.uint64(3) + part)
        at += 8
        more = more[length[more] > at]
    return out


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each text's first word to the next text's; 0 for a text without words."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
