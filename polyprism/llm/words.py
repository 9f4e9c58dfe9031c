"""Words, lines and rolling hashes of whole Arrow string columns, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. None of these bytes occurs inside a multi-byte UTF-8
character, so spans found on bytes are spans of characters. Hashes are 64-bit
polynomials over a random value per byte. They are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, 9, 10, 11, 12, 13])
SHINGLE_WORDS = 5

_SLICE = 1 << 18  # bytes hashed at a time
_U = np.uint64
_is_word = np.ones(256, bool)
_is_word[list(SPACES)] = False
_rng = np.random.default_rng(20210)
_values = _rng.integers(1, 1 << 63, 256).astype(_U) * _U(2) + _U(1)
_folded = _values.copy()
_folded[65:91] = _values[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEPS = (_rng.integers(1, 1 << 62, 64).astype(_U) * _U(2) + _U(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = max(_SLICE, 1 << (n - 1).bit_length())
    if size not in _tables:
        _tables.clear()
        _tables[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


@dataclass
class Texts:
    """UTF-8 bytes of a column of texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    off = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return Texts(raw[off[0]:off[-1]], off - off[0])


def word_spans(t: Texts, part_of_word: np.ndarray = _is_word) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the position of each text's first word.

    ``part_of_word`` tells for each of the 256 bytes whether a word may hold it.
    """
    inside = part_of_word[t.data]
    edge = np.empty(len(inside) + 1, bool)
    edge[0], edge[-1] = True, True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[t.offsets] = True  # a word ends with its text
    at = np.flatnonzero(edge)
    keep = inside[at[:-1]] if len(inside) else np.zeros(len(at) - 1, bool)
    starts, ends = at[:-1][keep], at[1:][keep]
    return starts, ends, np.searchsorted(starts, t.offsets)


def line_spans(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_spans`` for the pieces of every text between line feeds, empty ones included."""
    feeds = np.flatnonzero(t.data == 10)
    starts = np.sort(np.concatenate([t.offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([t.offsets[1:], feeds]), kind="stable")
    before = np.searchsorted(feeds, t.offsets)  # line feeds before each text
    return starts, ends, before + np.arange(len(t.offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; spans ascend and do not overlap.

    ``fold_case`` treats A-Z as a-z. Work goes in slices of spans, so memory
    beyond the result stays near the longer of one slice and one span.
    """
    table = _folded if fold_case else _values
    out = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + _SLICE, "right")))
        hi = ends[j - 1]
        up, down = _power_tables(int(hi - lo) + 1)
        total = np.zeros(hi - lo + 1, _U)
        np.cumsum(table[data[lo:hi]] * up[:hi - lo], out=total[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive word hashes of one text."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, _U)
    out = words[:count] * _STEPS[0]
    for k in range(1, n):
        out += words[k:k + count] * _STEPS[k]
    return out


def shingle_set(words: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's ``n``-word shingles.

    A text of fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    if not len(words):
        return np.empty(0, _U)
    grams = mix(window_hashes(words, min(n, len(words))) + _U(min(n, len(words))))
    grams.sort()
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def char_lengths(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Characters in each span: its bytes less those that continue a character."""
    more = np.flatnonzero((data & 0xC0) == 0x80)
    return ends - starts - (np.searchsorted(more, ends) - np.searchsorted(more, starts))


def slices(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column of at most ``most_bytes`` of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    i = 0
    while i < len(sizes):
        before = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield i, j
        i = j
