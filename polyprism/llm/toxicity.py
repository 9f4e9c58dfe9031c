"""Toxicity from a learned lexicon, misspellings included, and the context of each find.

A bounded sample of labelled documents yields terms and word beginnings that
mark toxic texts. They form a trie. An automaton that allows one edit runs over
the trie, and its states are worked out as texts need them, so a word costs one
look-up per letter. Finds between quotation marks count for less than others,
and so do misspelled ones. A logistic curve, fitted on the same sample, turns the sum into a score.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from polyprism.llm.samples import fold, sample_per_label
from polyprism.llm.words import Texts, slices, span_hashes, texts_of, word_spans
from polyprism.session import materialize

SAMPLE_DOCS = 3000  # most documents of each label that lexicon and curve are learned from
LEAST_DOCS = 5  # toxic documents that hold a term
CHANCE = 1e-4  # a term is left out if its documents would be toxic by chance more often than this, about
STEM_LETTERS = (4, 8)
MISSPELLED_LETTERS = 5  # terms of fewer letters must match exactly
MISSPELLED_SHARE = 0.5
QUOTED_SHARE = 0.25
CONTEXT_BYTES = 80  # how far on either side quotation marks count
TOXIC_FROM = 0.7

# Which marks end a quotation that a mark opens. An apostrophe between two letters is none.
_CLOSING = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "‹": "›", "›": "‹"}
_MARK = re.compile(r"(?<!\w)’|’(?!\w)|[\"“”„«»‘‹›]")
_part = np.zeros(256, bool)
_part[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Lexicon:
    """Terms in a trie, read by an automaton that allows one edit after the first letter."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]) -> None:
        self.children, self.weight = [{}], [0.0]
        self.stem, self.fuzzy, self.fuzzy_stem = [False], [False], [False]
        for terms, is_stem in ((words, False), (stems, True)):
            for term, weight in terms.items():
                node = 0
                for c in term:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                        self.weight.append(0.0)
                        self.stem.append(False)
                        self.fuzzy.append(False)
                        self.fuzzy_stem.append(False)
                    node = self.children[node][c]
                self.weight[node] = max(self.weight[node], weight)
                self.stem[node] |= is_stem
                self.fuzzy[node] |= not is_stem and len(term) >= MISSPELLED_LETTERS
                self.fuzzy_stem[node] |= is_stem and len(term) >= MISSPELLED_LETTERS
        self.clear()

    def clear(self) -> None:
        """Forget the states worked out so far."""
        start = frozenset({(0, 0)})
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def _step(self, state: int, c: str) -> int:
        """The next state, or the negative place of a stem's node less one once a stem is complete.

        A stem completed with an edit stays in the state as ``(node, 2)``, whatever follows. Its last
        letter must match, as any word that begins with all but that letter would count otherwise.
        """
        after = set()
        for node, edits in self.states[state]:
            if edits == 2:
                after.add((node, 2))
                continue
            exact = self.children[node].get(c)
            if exact is not None:
                if not edits and self.stem[exact]:
                    return -1 - exact
                after.add((exact, edits))
                if edits and self.fuzzy_stem[exact]:
                    after.add((exact, 2))
            if node and not edits:
                after.add((node, 1))  # a letter too many
                for d, child in self.children[node].items():
                    if d != c:
                        after.add((child, 1))  # another letter
                    last = self.children[child].get(c)
                    if last is not None:
                        after.add((last, 1))  # a letter missing
                        if self.fuzzy_stem[last]:
                            after.add((last, 2))
        after = frozenset(after)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after]

    def find(self, word: str) -> float:
        """Weight of the term that a word is, begins with or misspells; 0 if none."""
        state = 0
        for c in word:
            key = state, c
            state = self.steps.get(key)
            if state is None:
                state = self.steps[key] = self._step(*key)
            if state < 0:
                return self.weight[-1 - state]
            if not self.states[state]:
                return 0.0
        found = [self.weight[n] * (MISSPELLED_SHARE if e else 1) for n, e in self.states[state]
                 if self.weight[n] and (e != 1 or self.fuzzy[n])]
        # The last letter may be missing.
        found += [self.weight[k] * MISSPELLED_SHARE for n, e in self.states[state] if n and not e
                  for k in self.children[n].values() if self.fuzzy[k]]
        return max(found, default=0.0)


def _quoted(data: np.ndarray, start: int, end: int, low: int, high: int) -> bool:
    """Whether a quotation is open at the term and ends after it, within the context and the text."""
    before, term, after = (data[a:b].tobytes().decode("utf-8", "ignore") for a, b in (
        (max(low, start - CONTEXT_BYTES), start), (start, end), (end, min(high, end + CONTEXT_BYTES))))
    closing = ""
    for mark in _MARK.finditer(before + term + after):
        if mark.start() >= len(before):
            if closing and mark[0] in closing:
                return True
        elif closing:
            closing = "" if mark[0] in closing else closing
        else:
            closing = _CLOSING.get(mark[0], "")
    return False


def _spaced(t: Texts) -> Texts:
    """The texts with spaces for all characters beyond ASCII that are neither letters nor digits."""
    leads = np.flatnonzero(t.data >= 0xC0)
    if not len(leads):
        return t
    size = 2 + (t.data[leads] >= 0xE0).astype(np.int64) + (t.data[leads] >= 0xF0)
    packed = np.zeros(len(leads), np.uint32)
    for k in range(4):
        packed |= np.where(k < size, t.data[np.minimum(leads + k, len(t.data) - 1)], 0).astype(np.uint32) << (24 - 8 * k)
    kinds, which = np.unique(packed, return_inverse=True)
    apart = np.array([not int(c).to_bytes(4, "big").rstrip(b"\0").decode().isalnum() for c in kinds])[which]
    if not apart.any():
        return t
    data = t.data.copy()
    for k in range(4):
        data[leads[apart & (k < size)] + k] = 32
    return Texts(data, t.offsets)


def weigh(t: Texts, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the weights of all finds in each text, and its number of words."""
    starts, ends, first = word_spans(_spaced(t), _part)
    _, one, which = np.unique(span_hashes(t.data, starts, ends), return_index=True, return_inverse=True)
    whole, weights = t.data.tobytes(), np.zeros(len(one))
    if len(lexicon.steps) > 2_000_000:
        lexicon.clear()
    for k, (s, e) in enumerate(zip(starts[one].tolist(), ends[one].tolist())):
        weights[k] = lexicon.find(whole[s:e].decode().lower())
    out = np.zeros(len(t))
    finds = np.flatnonzero(weights[which] > 0) if len(one) else np.empty(0, np.int64)
    text = np.searchsorted(first, finds, "right") - 1
    for k, i in zip(finds.tolist(), text.tolist()):
        quoted = _quoted(t.data, starts[k], ends[k], t.offsets[i], t.offsets[i + 1])
        out[i] += weights[which[k]] * (QUOTED_SHARE if quoted else 1)
    return out, np.diff(first)


def _terms(sample: DataFrame, share: float) -> pd.DataFrame:
    """Words and word beginnings that nearly only toxic documents of the sample hold.

    ``share`` of the sample is toxic. The larger it is, the more documents it takes to
    tell a term from a rare word that happens to stand in toxic ones only.
    """
    low, high = STEM_LETTERS
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    each = sample.select("label", F.monotonically_increasing_id().alias("doc"), F.explode(words).alias("word")).where(
        F.length("word") >= low - 1)
    parts = F.concat(F.array(F.struct(F.col("word").alias("term"), F.lit(False).alias("stem"))),
                     F.when(F.length("word") >= low, F.transform(
                         F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high))),
                         lambda n: F.struct(F.substring("word", F.lit(1), n).alias("term"), F.lit(True).alias("stem"))))
                     .otherwise(F.array()))
    counts = (each.select("label", "doc", F.explode(parts).alias("p")).groupBy("p", "doc", "label").agg(F.lit(1))
              .groupBy("p").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")))
    among = F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (among * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (among * (1 - share)))).otherwise(0)
    return counts.select("p.term", "p.stem", "toxic", "clean").where(
        (F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") >= 20 * F.col("clean")) & (surprise >= -np.log(CHANCE))).orderBy(
        F.desc("toxic"), "term", "stem").toPandas()


def _lexicon(counts: pd.DataFrame) -> Lexicon:
    """The shortest list of words and word beginnings that covers what ``counts`` has.

    A beginning is taken only where no single word and no longer beginning explains most of it.
    """
    weight = np.log((counts["toxic"] + 0.5) / (counts["clean"] + 0.5))
    rows = list(zip(counts["term"], counts["stem"], counts["toxic"], weight))
    words = {t: (n, w) for t, stem, n, w in rows if not stem}
    longest: dict[str, int] = {}
    for term, (n, _) in words.items():
        for k in range(STEM_LETTERS[0], len(term) + 1):
            longest[term[:k]] = max(longest.get(term[:k], 0), n)
    longer: dict[str, int] = {}
    for term, stem, n, _ in rows:
        if stem:
            longer[term[:-1]] = max(longer.get(term[:-1], 0), n)
    stems: dict[str, float] = {}
    covered = lambda term: any(term[:k] in stems for k in range(STEM_LETTERS[0], len(term) + 1))
    for term, stem, n, w in sorted(rows, key=lambda r: (len(r[0]), r[0])):
        if stem and longest.get(term, 0) < 0.8 * n and longer.get(term, 0) < 0.95 * n and not covered(term):
            stems[term] = float(w)
    # Words that a beginning covers stay as well: their misspellings may not have that beginning.
    return Lexicon({t: float(w) for t, (_, w) in words.items()}, stems)


def _traits(mass: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(mass)), np.log1p(mass), np.log1p(100 * mass / (words + 10))], axis=1)


def _curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton steps."""
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(b)),
                               x.T @ (y - p) - penalty * b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return b


_FINDS = StructType([StructField("mass", DoubleType()), StructField("words", LongType())])


def _weighed(lexicon: Lexicon, text: str) -> Column:
    lexicon.clear()

    @F.arrow_udf(_FINDS)
    def weighed(texts: pa.Array) -> pa.Array:
        parts = [weigh(texts_of(texts[i:j]), lexicon) for i, j in slices(texts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([m for m, _ in parts] + [np.empty(0)])),
             pa.array(np.concatenate([n for _, n in parts] + [np.empty(0, np.int64)]))], names=_FINDS.names)

    return weighed.asNondeterministic()(F.col(text))


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and curve from at most ``most`` documents (id, text) of each label (id, label 0 or 1)."""
    sample = materialize(sample_per_label(docs, labels, most), "sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    lexicon = _lexicon(_terms(sample, (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)))
    rows = sample.select("label", _weighed(lexicon, "text").alias("f")).select("label", "f.*").toPandas()
    curve = _curve(_traits(rows["mass"].to_numpy(), rows["words"].to_numpy()), rows["label"].to_numpy(float))
    return lexicon, curve


def add_toxicity(docs: DataFrame, model: tuple[Lexicon, np.ndarray], text: str = "text",
                 into: str = "toxicity") -> DataFrame:
    """Add a column with a score from 0 to 1; higher means more likely toxic.

    Null and empty texts score as texts without any find. A column already named ``into`` is replaced.
    """
    lexicon, b = model
    mass, words = F.col("_finds.mass"), F.col("_finds.words")
    power = b[0] + b[1] * F.log1p(mass) + b[2] * F.log1p(100 * mass / (words + 10))
    return docs.withColumn("_finds", _weighed(lexicon, text)).withColumn(into, 1 / (1 + F.exp(-power))).drop("_finds")


def fit_documents(docs: DataFrame, labels: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """A model from the documents whose labels may be learned from: two folds of three."""
    known = labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id", 3) != 1))
    return fit(docs.select(F.col("doc_id").alias("id"), "text").where("text is not null"),
               known.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")).distinct())


def drop_toxic(docs: DataFrame, model: tuple[Lexicon, np.ndarray]) -> DataFrame:
    """The rows that score below ``TOXIC_FROM``, with the columns they came with."""
    return add_toxicity(docs, model, into="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is kept out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return add_toxicity(docs, model, into="score").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))
