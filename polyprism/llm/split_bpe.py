"""BPE encoding and decoding of whole texts with certain cuts, from a tokenizer file with word ends.

Many pairs of bytes occur inside no token of the vocabulary. No merge can ever
join such a pair, so words can be cut there before any merge is tried. The
fragments are encoded independently, each distinct one once for a slice of
texts, and their ids are put in a row.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from polyprism.llm.pieces import ragged
from polyprism.llm.words import slices, span_hashes

TOKENIZER = "word_bpe_49k.json"
SHORT = 16  # bytes; fragments up to this length are merged together, longer ones one by one

_NONE = np.iinfo(np.int64).max
_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class SplitBpe:
    """A byte-level BPE with a suffix for word ends, read from a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        suffix, splitters = model["end_of_word_suffix"], spec["pre_tokenizer"].get("pretokenizers", [])
        if (model["type"] != "BPE" or not suffix or spec["decoder"] or spec["post_processor"]
                or model["continuing_subword_prefix"] or model["dropout"] or model["ignore_merges"]
                or spec["normalizer"] != _NORMALIZER or [s["type"] for s in splitters] != ["Split", "ByteLevel"]
                or any(a["single_word"] or a["lstrip"] or a["rstrip"] or a["normalized"] for a in added)):
            raise ValueError(f"{path} is not a lower-case BPE with word ends")
        self.library = Tokenizer.from_file(path)
        self.pattern, self.unassigned = regex.compile(splitters[0]["pattern"]["Regex"]), np.array(
            [unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])
        vocab, letters = model["vocab"], _byte_letters()
        self.byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.first_ids = np.array([[vocab[letter + end] for letter in letters] for end in ("", suffix)])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        keys = np.array([a << 32 | b for a, b in self.merges])
        order = np.argsort(keys)
        self.keys, self.found = keys[order], np.array([r << 32 | i for r, i in self.merges.values()])[order]
        self.joins = np.zeros((256, 256), bool)  # pairs of bytes that occur inside a token
        for token in vocab:
            data = [self.byte_of[letter] for letter in token.removesuffix(suffix)]
            self.joins[data[:-1], data[1:]] = True
        self.special = {a["content"]: a["id"] for a in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        names = vocab | self.special
        shown = [b""] * (max(names.values()) + 1)
        for token, i in names.items():
            shown[i] = token.encode() + b" "
        self.shown, self.shown_sizes = np.frombuffer(b"".join(shown), np.uint8), np.array([len(s) for s in shown])
        self.shown_starts = np.cumsum(self.shown_sizes) - self.shown_sizes

    def _has_unassigned(self, text: str) -> bool:
        """Whether a text has code points without a meaning yet, which Unicode versions treat differently."""
        return not text.isascii() and bool(self.unassigned[np.frombuffer(text.encode("utf-32-le"), "<u4")].any())

    def words(self, text: str) -> list[str]:
        """The words of a text, in lower case. Lower case does not depend on the place in a word."""
        if self._has_unassigned(text):
            return [word for chunk in re.split(r"[\t-\r ]+", text) for word in (
                self._library_words(chunk) if self._has_unassigned(chunk) else self.words(chunk))]
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _library_words(self, chunk: str) -> list[str]:
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))
        return [bytes(map(self.byte_of.__getitem__, word)).decode() for word, _ in found]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair and the id it merges into, in one number; ``_NONE`` if it does not merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.found[at], _NONE)

    def _merge_alike(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge fragments of one length, one per row; yields row numbers with their final ids."""
        rows, found = np.arange(len(ids)), self._look_up(ids[:, :-1], ids[:, 1:])
        while len(rows) and ids.shape[1] > 1:
            at = found.argmin(1)
            best = found[np.arange(len(rows)), at]
            live = best < _NONE
            yield rows[~live], ids[~live]
            rows, ids, found, at, best = rows[live], ids[live], found[live], at[live], best[live]
            if not len(rows):
                return
            line, width = np.arange(len(rows)), ids.shape[1]
            ids[line, at] = best & 0xFFFFFFFF
            left = np.arange(width - 1)
            ids = np.take_along_axis(ids, left + (left > at[:, None]), 1)
            found = np.take_along_axis(found, left[:-1] + (left[:-1] >= at[:, None]), 1)
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < width - 2))
                found[near, side[near]] = self._look_up(ids[near, side[near]], ids[near, side[near] + 1])
        yield rows, ids

    def merge(self, ids: list[int]) -> list[int]:
        """Merge one fragment of any length: the best-ranked pair first, leftmost among equals."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        pairs = [(self.merges[a, b][0], i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (a, b) in self.merges]
        heapq.heapify(pairs)
        while pairs:
            _, i, left, right = heapq.heappop(pairs)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # one of the two has merged with another symbol since
            ids[i], ids[j], after[i] = self.merges[left, right][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else -1
                if b >= 0 and (found := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(pairs, (found[0], a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        data = np.frombuffer("".join(words).encode(), np.uint8)
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        word_ends = letters[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        cut = np.ones(len(data), bool)
        cut[:-1] = ~self.joins[data[:-1], data[1:]]
        cut[word_ends - 1] = True
        ends = np.flatnonzero(cut) + 1
        starts = np.concatenate([[0], ends[:-1]])
        final = np.zeros(len(data) + 1, np.int64)
        final[word_ends] = 1
        key = span_hashes(data, starts, ends) ^ final[ends].astype(np.uint64)
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        begin, size = starts[first], (ends - starts)[first]
        symbols = self.first_ids[final[1:], data]
        owners, merged = [], []
        for length in range(1, SHORT + 1):
            alike = np.flatnonzero(size == length)
            for rows, ids in self._merge_alike(symbols[begin[alike, None] + np.arange(length)]):
                owners.append(np.repeat(alike[rows], ids.shape[1]))
                merged.append(ids.ravel())
        for i in np.flatnonzero(size > SHORT).tolist():
            merged.append(np.array(self.merge(symbols[begin[i]:begin[i] + size[i]].tolist())))
            owners.append(np.full(len(merged[-1]), i))
        owner = np.concatenate(owners)
        ids, count = np.concatenate(merged)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(first))
        total = np.concatenate([[0], np.cumsum(count[which])])
        return (ids[ragged((np.cumsum(count) - count)[which], count[which])],
                np.diff(total[np.searchsorted(ends, word_ends) + 1], prepend=0))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        words, counts, specials = [], [], []
        for text in texts:
            before = len(words)
            for part in self.specials.split(text or "") if self.specials else [text or ""]:
                if part in self.special:
                    specials.append((len(words), self.special[part]))
                    words.append(" ")  # holds the place of the special token
                else:
                    words += self.words(part)
            counts.append(len(words) - before)
        ids, sizes = self.encode_words(words)
        at = np.concatenate([[0], np.cumsum(sizes)])
        for word, special in specials:
            ids[at[word]] = special
        return ids, at[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids. The file names no decoder, so tokens are shown with spaces between them."""
        sizes = self.shown_sizes[ids]
        whole = self.shown[ragged(self.shown_starts[ids], sizes)].tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets].tolist()
        return [whole[a:max(a, b - 1)].decode() for a, b in zip(at, at[1:])]


@lru_cache(1)
def _tokenizer(name: str) -> SplitBpe:
    return SplitBpe(SparkFiles.get(name))


def add_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add a struct column of ``ids`` (array of int), ``packed`` and ``decoded``.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, the form of token files, and
    ``decoded`` the text that the ids give back. ``tokenizer_path`` is a file that the driver reads;
    Spark sends it to the executors. A null or empty text, or one of white space, has no ids and decodes
    to an empty text. A column already named ``into`` is replaced, all others stay.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("packed", BinaryType()),
                             StructField("decoded", StringType())]))
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(name)
        for texts in batches:
            for i, j in slices(texts):
                ids, at = tokenizer.encode(texts[i:j].to_pylist())
                values, at32 = ids.astype("<i4"), pa.array(at.astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), j - i, [
                    None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(values)])
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(at32, pa.array(values)), packed,
                     pa.array(tokenizer.decode(ids, at), pa.string())], names=["ids", "packed", "decoded"])

    return docs.withColumn(into, encoded.asNondeterministic()(F.col(text)))


def tokenizer_in(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, and digests of ids and decoded text, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    t = F.col("tokens")
    return add_tokens(docs, tokenizer_in()).select(
        "doc_id", F.size(t.ids).cast("long").alias("n_tokens"),
        F.sha2(t.packed, 256).alias("ids_sha256"), F.sha2(t.decoded, 256).alias("decoded_sha256"))
