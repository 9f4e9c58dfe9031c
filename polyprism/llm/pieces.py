"""SentencePiece BPE encoding and decoding of whole texts with a given model file, in numpy.

Texts are cut into words that no piece of the model spans. The distinct words
of a batch are encoded together in rounds: in every word, the pair of
neighbouring symbols of best rank is found, leftmost among equals, and all
these pairs merge at once, until no word has a pair left. One merge per word
and round keeps the order of merges that the model's own encoder follows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from polyprism.llm.words import slices, span_hashes, texts_of

MODEL = "piece_bpe_32k.model"
LONG_WORD = 64  # symbols; longer words merge one by one from a heap instead of in rounds

_MARK = "▁"  # stands for a space in pieces
_NONE = np.iinfo(np.int32).max


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``starts`` and have ``sizes`` items, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Pieces:
    """A SentencePiece BPE model with byte fallback, no normalisation and a leading space.

    Symbols are piece ids, or the size of the vocabulary plus the code point for
    characters that are no piece.
    """

    def __init__(self, path: str) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = size = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
        self.byte_ids = np.zeros(256, np.int64)
        raw = []
        for i, name in enumerate(names):
            if sp.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
            raw.append(bytes([int(name[3:5], 16)]) if sp.is_byte(i) else " ⁇ ".encode() if sp.is_unknown(i)
                       else b"" if i in special else name.replace(_MARK, " ").encode())
        if not self.byte_ids.all():
            raise ValueError(f"{path} has no byte pieces")
        self.raw, self.raw_sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw])
        self.raw_starts = np.cumsum(self.raw_sizes) - self.raw_sizes
        ids = {names[i]: i for i in range(size) if i not in special and not sp.is_byte(i)}
        if any(_MARK in name.lstrip(_MARK) for name in ids):
            raise ValueError(f"{path} has pieces of several words")
        self.of_char = np.arange(0x110000) + size
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        symbol = lambda s: int(self.of_char[ord(s)]) if len(s) == 1 else ids.get(s)
        ranks = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in ids.values()}, reverse=True))}
        pairs = {}
        for name, i in ids.items():
            for k in range(1, len(name)):
                a, b = symbol(name[:k]), symbol(name[k:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = (ranks[sp.get_score(i)], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs))
        self.ranks, self.merged = np.array([pairs[k] for k in self.keys.tolist()]).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, ``_NONE`` if they do not merge, and what they merge into."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE), self.merged[at]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The merges of one word of any length, in the order of rank and place."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                left, right = symbols[i], symbols[after[i]]
                if found := self.pairs.get(left << 32 | right):
                    heapq.heappush(heap, (found[0], i, left, right, found[1]))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right, into = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = into, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words, and how many each word has; ``sizes`` are those before."""
        done, done_words = [], []
        word, starts = np.arange(len(sizes)), np.cumsum(sizes) - sizes
        for w in np.flatnonzero(sizes > LONG_WORD):
            left = self._merge_long(symbols[starts[w]:starts[w] + sizes[w]].tolist())
            done.append(np.array(left))
            done_words.append(np.full(len(left), w))
        word = np.flatnonzero((sizes <= LONG_WORD) & (sizes > 0))
        symbols, sizes = symbols[ragged(starts[word], sizes[word])], sizes[word]
        rank, into = self._look_up(symbols[:-1], symbols[1:])
        rank, into = np.append(rank, _NONE), np.append(into, 0)
        rank[np.cumsum(sizes) - 1] = _NONE
        while len(word):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            live = best >> 32 < _NONE
            if not live.all():
                over = np.repeat(~live, sizes)
                done.append(symbols[over])
                done_words.append(np.repeat(word[~live], sizes[~live]))
                best -= np.cumsum(np.where(live, 0, sizes))  # places after the finished words have gone
                symbols, rank, into = symbols[~over], rank[~over], into[~over]
                word, sizes, best = word[live], sizes[live], best[live]
                starts = np.cumsum(sizes) - sizes
                if not len(word):
                    break
            at = best & 0xFFFFFFFF
            symbols[at] = into[at]
            rank[at] = rank[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            last = at + 1 == starts + sizes - 1
            first = at == starts
            symbols, rank, into = symbols[keep], rank[keep], into[keep]
            at, sizes = at - np.arange(len(at)), sizes - 1
            rank[at[last]] = _NONE
            right, left = at[~last], at[~first]
            rank[right], into[right] = self._look_up(symbols[right], symbols[right + 1])
            rank[left - 1], into[left - 1] = self._look_up(symbols[left - 1], symbols[left])
        words = np.concatenate([*done_words, np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(words, kind="stable")
        return np.concatenate([*done, np.empty(0, np.int64)]).astype(np.int64)[order], words[order]

    def _as_bytes(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their bytes."""
        odd = symbols >= self.size
        if not odd.any():
            return symbols, words
        chars = (symbols[odd] - self.size).astype("<u4").tobytes().decode("utf-32-le")
        sizes = np.ones(len(symbols), np.int64)
        point = symbols[odd] - self.size
        sizes[odd] = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
        out = np.repeat(symbols, sizes)
        out[np.repeat(odd, sizes)] = self.byte_ids[np.frombuffer(chars.encode(), np.uint8)]
        return out, np.repeat(words, sizes)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        column = pc.replace_substring(column.fill_null("").cast(pa.large_string()), _MARK, " ")
        filled = pc.if_else(pc.equal(pc.binary_length(column), 0), "", " ").cast(pa.large_string())
        t = texts_of(pc.binary_join_element_wise(filled, column, pa.scalar("", pa.large_string())))
        space = t.data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[t.offsets[:-1][np.diff(t.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(t.data))[:len(starts)]
        _, first, which = np.unique(span_hashes(t.data, starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        words = t.data[ragged(starts[first], sizes)]
        chars = np.frombuffer(words.tobytes().decode().replace(" ", _MARK).encode("utf-32-le"), "<u4")
        heads = np.concatenate([[0], np.cumsum((words & 0xC0) != 0x80)])
        edge = heads[np.concatenate([[0], np.cumsum(sizes)])]
        symbols, owner = self._as_bytes(*self._merge(self.of_char[chars], np.diff(edge)))
        size = np.bincount(owner, minlength=len(first))
        ids = symbols[ragged((np.cumsum(size) - size)[which], size[which])]
        total = np.concatenate([[0], np.cumsum(size[which])])
        return ids, total[np.searchsorted(starts, t.offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that form no character become U+FFFD."""
        sizes = self.raw_sizes[ids]
        data = self.raw[ragged(self.raw_starts[ids], sizes)]
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        whole = data.tobytes()
        return [whole[a + (whole[a:a + 1] == b" "):b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


@lru_cache(1)
def _model(name: str) -> Pieces:
    return Pieces(SparkFiles.get(name))


def add_pieces(docs: DataFrame, model_path: str, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add a struct column of ``ids`` (array of int) and ``decoded`` (the text that the ids give back).

    ``model_path`` is a file that the driver reads; Spark sends it to the executors. A null or empty
    text has no ids and decodes to an empty text. The mark U+2581 in a text comes back as a space, as
    the model has one symbol for both. A column already named ``into`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(name)
        for texts in batches:
            for i, j in slices(texts):
                ids, at = model.encode(texts[i:j])
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.StructArray.from_arrays([lists, pa.array(model.decode(ids, at), pa.string())],
                                                 names=["ids", "decoded"])

    return docs.withColumn(into, encoded.asNondeterministic()(F.col(text)))


def model_in(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of ids and decoded text, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    p = F.col("pieces")
    return add_pieces(docs, model_in()).select(
        "doc_id", F.size(p.ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(p.ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(p.decoded, 256).alias("decoded_sha256"))
