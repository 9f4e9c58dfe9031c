"""Quality rules: how much of a text lies in repeated phrases and repeated lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from polyprism.llm.words import char_lengths, line_spans, slices, span_hashes, texts_of, window_hashes, word_spans

# Largest share of a text's word characters that may lie in repeated phrases of so many words.
PHRASE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
LEAST_WORDS = 10
REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
           *(f"phrase{n}_chars" for n in PHRASE_LIMITS)]
_is_symbol = np.zeros(256, bool)
_is_symbol[list(SYMBOLS)] = True


def _repeated(values: np.ndarray) -> np.ndarray:
    """True at each value that occurs more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """True at each of ``n`` words that one of the windows of ``length`` words covers."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _phrase_cover(words: np.ndarray, chars: np.ndarray) -> tuple[int, list[int]]:
    """Words in repeated windows of the shortest length, and characters covered at each length.

    A longer repeated window begins with a shorter one, so each length looks
    only at the places where the previous one found a repetition.
    """
    at, n_repeat, cover = None, 0, []
    for n in PHRASE_LIMITS:
        grams = window_hashes(words, n)
        at = np.arange(len(grams)) if at is None else at[at < len(grams)]
        at = at[_repeated(grams[at])]
        if not len(at):
            break
        inside = _covered(at, n, len(words))
        n_repeat = n_repeat if cover else int(inside.sum())
        cover.append(int(chars[inside].sum()))
    return n_repeat, cover + [0] * (len(PHRASE_LIMITS) - len(cover))


def measure(column: pa.Array) -> np.ndarray:
    """One row of the counts in ``_COUNTS`` for every text of the column."""
    t = texts_of(column)
    out = np.zeros((len(t), len(_COUNTS)), np.int64)
    starts, ends, first = word_spans(t)
    words, chars = span_hashes(t.data, starts, ends), char_lengths(t.data, starts, ends)
    lines, line_ends, first_line = line_spans(t)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    doc_of_line = np.repeat(np.arange(len(t)), np.diff(first_line))[filled]
    lines, line_ends = lines[filled], line_ends[filled]
    line_hashes, line_chars = span_hashes(t.data, lines, line_ends), char_lengths(t.data, lines, line_ends)
    first_line = np.searchsorted(doc_of_line, np.arange(len(t) + 1))
    out[:, 0] = np.diff(first)
    out[:, 2] = np.diff(np.searchsorted(np.flatnonzero(_is_symbol[t.data]), t.offsets))
    for i in range(len(t)):
        w, c = words[first[i]:first[i + 1]], chars[first[i]:first[i + 1]]
        out[i, 1] = c.sum()
        k = slice(first_line[i], first_line[i + 1])
        if k.stop - k.start > 1:
            again = np.ones(k.stop - k.start, bool)
            again[np.unique(line_hashes[k], return_index=True)[1]] = False
            out[i, 3], out[i, 5] = again.sum(), line_chars[k][again].sum()
        out[i, 4], out[i, 6:] = _phrase_cover(w, c)
    return out


@F.arrow_udf(StructType([StructField(c, LongType()) for c in _COUNTS]))
def _measure(texts: pa.Array) -> pa.Array:
    found = [measure(texts[i:j]) for i, j in slices(texts)]
    table = np.concatenate(found) if found else np.zeros((0, len(_COUNTS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=_COUNTS)


_measure = _measure.asNondeterministic()  # so that a filter on the result does not compute it again


def add_repetition(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """Add a struct column with every text's counts and verdicts; rows and other columns stay as they are.

    The struct holds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in 5-word windows that occur twice or more),
    the characters inside repeated lines and inside repeated phrases of 5 to 10 words, ``base_failed``
    (too few words or too many repeated ones) and ``kept``.

    A null, empty or blank text counts nothing and fails. A column already named ``into`` is replaced.
    """
    counted = docs.withColumn(into, _measure(F.col(text)))
    q = F.col(into)
    failed = (q.n_words < LEAST_WORDS) | (100 * q.n_repeat_words > REPEAT_PERCENT * q.n_words)
    fine = q.dup_line_chars <= LINE_LIMIT * q.word_chars
    for n, limit in PHRASE_LIMITS.items():
        fine &= q[f"phrase{n}_chars"] <= limit * q.word_chars
    return counted.withColumn(into, F.struct(*[q[c].alias(c) for c in _COUNTS], failed.alias("base_failed"),
                                             (~failed & fine).alias("kept")))


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text the rules keep, with the columns they came with."""
    return add_repetition(docs, text, "_repetition").where("_repetition.kept").drop("_repetition")


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    q = "repetition"
    return add_repetition(docs, into=q).select(
        "doc_id", *[f"{q}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept", "dup_line_chars")],
        *[f"{q}.phrase{n}_chars" for n in PHRASE_LIMITS])
