"""Token counts under a unigram vocabulary, worked out on a trie of distinct words.

The best way to cut a word into tokens depends on the best ways to cut its
beginnings. Words that begin alike share those, so the distinct words of a
batch are laid out as a trie, and each shared beginning is scored once. A word
reads its count where it ends in the trie.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from polyprism.llm.pieces import model_in, ragged
from polyprism.llm.words import mix, slices, span_hashes, texts_of, word_spans

LONG_WORD = 200  # characters; longer words are scored on their own
_MARK = ord("▁")  # every word begins with it, as in the vocabulary
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


def zipf_scores(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log probabilities that fall with their rank, by Zipf's law."""
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(sp.get_piece_size())
              if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
    ranked = sorted(usable, key=lambda i: (-sp.get_score(i), i))
    weights = 1 / (np.arange(len(ranked)) + 2.7)
    return dict(zip(map(sp.id_to_piece, ranked), np.log(weights / weights.sum()).tolist()))


class Unigram:
    """Best cuts of words into vocabulary items.

    A character that no item covers is cut into one token per UTF-8 byte, each
    scored ``missing``. Among cuts of equal score, the one whose last token is shorter wins.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.missing = min(scores.values(), default=0.0) - 10
        self.longest = max(map(len, scores), default=1)
        self.powers = np.multiply.accumulate(np.array([1] + [_BASE] * self.longest, _U))
        self.tables = [(np.empty(0, _U), np.empty(0))]
        for n in range(1, self.longest + 1):
            items = [s for s in scores if len(s) == n]
            codes = np.frombuffer("".join(items).encode("utf-32-le"), "<u4").astype(_U).reshape(len(items), n)
            h = np.zeros(len(items), _U)
            for k in range(n):
                h = h * _BASE + mix(codes[:, k])
            order = np.argsort(h)
            self.tables.append((h[order], np.array([scores[s] for s in items])[order]))

    def _forward(self, word: str) -> tuple[float, int]:
        """Score and number of tokens of one word."""
        best = [(0.0, 0)]
        for i in range(1, len(word) + 1):
            size = len(word[i - 1].encode())
            score, count = best[i - 1][0] + self.scores.get(word[i - 1], self.missing * size), best[i - 1][1]
            top = score, count + (1 if word[i - 1] in self.scores else size)
            for n in range(2, min(i, self.longest) + 1):
                item = self.scores.get(word[i - n:i])
                if item is not None and best[i - n][0] + item > top[0]:
                    top = best[i - n][0] + item, best[i - n][1] + 1
            best.append(top)
        return best[-1]

    def cut(self, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and number of tokens of each distinct word; ``chars`` holds the code points of all in a row."""
        score, count = np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
        starts = np.cumsum(sizes) - sizes
        for w in np.flatnonzero(sizes > LONG_WORD):
            word = chars[starts[w]:starts[w] + sizes[w]].astype("<u4").tobytes().decode("utf-32-le")
            score[w], count[w] = self._forward(word)
        # Nodes of the trie at one depth at a time: ``node`` leads from words to nodes of equal beginnings.
        word = np.flatnonzero((sizes <= LONG_WORD) & (sizes > 0))
        node = np.zeros(len(word), np.int64)
        levels = [(np.zeros(1), np.zeros(1, np.int64), np.zeros(1, _U))]  # score, count and hash by node
        parents: list[np.ndarray] = []
        depth = 0
        while len(word):
            char = chars[starts[word] + depth].astype(np.int64)
            key, first, node = np.unique(node << 21 | char, return_index=True, return_inverse=True)
            parent, char = key >> 21, key & 0x1FFFFF
            mixed = mix(char.astype(_U))
            up = [parent]  # each node's ancestors, nearest first
            for level in reversed(parents[-(self.longest - 1):] if self.longest > 1 else []):
                up.append(level[up[-1]])
            h = levels[-1][2][parent] * _BASE + mixed
            size = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
            best, tokens = levels[-1][0][parent] + self.missing * size, levels[-1][1][parent] + size
            for n, above in enumerate(up[:self.longest], 1):
                before, counts, hashes = levels[-n]
                keys, items = self.tables[n]
                if not len(keys):
                    continue
                part = h - hashes[above] * self.powers[n]
                at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
                total = before[above] + items[at]
                better = (keys[at] == part) & ((total > best) | (n == 1))
                best = np.where(better, total, best)
                tokens = np.where(better, counts[above] + 1, tokens)
            levels = [*levels[-(self.longest - 1):], (best, tokens, h)] if self.longest > 1 else [(best, tokens, h)]
            parents = [*parents[-self.longest:], parent]
            depth += 1
            ends = sizes[word] == depth
            score[word[ends]], count[word[ends]] = best[node[ends]], tokens[node[ends]]
            word, node = word[~ends], node[~ends]
        return score, count

    def measure(self, column: pa.Array) -> np.ndarray:
        """Words, tokens and score of every text: three columns."""
        t = texts_of(column)
        starts, ends, first = word_spans(t)
        out = np.zeros((len(t), 3))
        out[:, 0] = np.diff(first)
        if not len(starts):
            return out
        _, one, which = np.unique(span_hashes(t.data, starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[one]
        words = t.data[ragged(starts[one], sizes)]
        edges = np.concatenate([[0], np.cumsum((words & 0xC0) != 0x80)])[np.concatenate([[0], np.cumsum(sizes)])]
        chars = np.frombuffer(words.tobytes().decode().encode("utf-32-le"), "<u4")
        chars = np.insert(chars, edges[:-1], _MARK)
        score, count = self.cut(chars, np.diff(edges) + 1)
        for column_no, values in ((1, count), (2, score)):
            total = np.concatenate([[0], np.cumsum(values[which])])
            out[:, column_no] = np.diff(total[first])
        return out


@lru_cache(1)
def _model(name: str) -> Unigram:
    return Unigram(zipf_scores(SparkFiles.get(name)))


_RESULT = StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType()),
                      StructField("score", DoubleType())])


def add_token_counts(docs: DataFrame, model_path: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add a struct column of ``n_words``, ``n_tokens`` and ``score`` (log probability of the best cut).

    ``model_path`` is a SentencePiece model whose pieces and their order form the vocabulary. White
    space parts words and is not counted. Null, empty and blank texts have no tokens and score 0.
    A column already named ``into`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    @F.arrow_udf(_RESULT)
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, 3)), *(_model(name).measure(texts[i:j]) for i, j in slices(texts, 32 << 20))])
        return pa.StructArray.from_arrays([pa.array(rows[:, 0].astype(np.int64)), pa.array(rows[:, 1].astype(np.int64)),
                                           pa.array(rows[:, 2].copy())], names=_RESULT.names)

    return docs.withColumn(into, counted.asNondeterministic()(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, tokens and unigram score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return add_token_counts(docs, model_in()).select("doc_id", "tokens.*")
