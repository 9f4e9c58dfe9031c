"""The language model against its textbook formulas on a corpus small enough to count by hand."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from polyprism.llm import ngram_model

# Made-up sentences for this test.
CORPUS = ["a b a c", "a b", "B a b c c", "a c", "d a b", "", None, "e e e e f", "a b d", "c\td\n a", "é a b"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["</s>"]


def brute(corpus, model):
    pairs = Counter(p for t in corpus for w in [["<s>", *words(t)]] for p in zip(w, w[1:]))
    vocabulary = {w for _, w in pairs}
    after, before, total = {}, Counter(), Counter()
    for (v, w), n in pairs.items():
        after.setdefault(v, []).append(n)
        before[w] += 1
        total[v] += n
    d, e = model.pair_discounts, model.word_discounts
    even = 1 / (len(vocabulary) + 1)

    def alone(w):
        left = sum(e[min(n, 3)] for n in before.values()) / len(pairs)
        return max(before[w] - e[min(before[w], 3)], 0) / len(pairs) + left * even

    def p(v, w):
        if v not in after:
            return alone(w)
        n = pairs[v, w]
        return max(n - d[min(n, 3)], 0) / total[v] + sum(d[min(k, 3)] for k in after[v]) / total[v] * alone(w)

    return p, vocabulary


@pytest.fixture(scope="module")
def model(spark):
    return ngram_model.fit(spark.createDataFrame([(t,) for t in CORPUS], "text string"), shards=3)


def test_probabilities_follow_the_formulas_and_sum_to_one(model):
    p, vocabulary = brute(CORPUS, model)
    for v in ["<s>", "a", "e", "unseen"]:
        assert math.isclose(sum(p(v, w) for w in vocabulary) + p(v, "unseen"), 1, rel_tol=1e-9)
    texts = [*CORPUS, "x a b y", "f e", "A B", "   "]
    got = model.score(pa.array(texts))
    counts = Counter(w for t in CORPUS for w in words(t))
    for text, (n, known, base, score) in zip(texts, got):
        w = words(text)
        assert (n, known) == (len(w), sum(x in counts for x in w))
        assert score == pytest.approx(sum(math.log10(p(a, b)) for a, b in zip(["<s>", *w], w)))
        assert base == pytest.approx(sum(math.log10(
            (counts[x] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for x in w))


def test_scores_in_spark_equal_direct_ones(spark, model):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(CORPUS)], "id int, text string, s string")
    rows = docs.withColumn("found", ngram_model.scored(model)).orderBy("id").collect()
    assert np.allclose([r.found.score for r in rows], model.score(pa.array(CORPUS))[:, 3])
    assert all(r.s == "x" for r in rows)


def test_empty_corpus_gives_even_chances(spark):
    empty = ngram_model.fit(spark.createDataFrame([], "text string"), shards=2)
    assert empty.score(pa.array(["a b", None]))[:, 3].tolist() == [0, 0]


def test_held_out_text_is_likelier_than_by_single_words(spark, tiny):
    rows = ngram_model.document_scores(spark, tiny).where("held_out").toPandas()
    assert rows["score"].sum() > rows["base_score"].sum()
