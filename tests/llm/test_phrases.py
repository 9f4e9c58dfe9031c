"""Collocations against plain counting of all phrases."""

import re
from collections import Counter

import numpy as np
import pytest

from polyprism.llm import phrases

_rng = np.random.default_rng(5)
_WORDS = ["the", "The", "of", "data", "New", "york", "city", "é", "日本", "x\x00y", "a'b", "-", "und", " "]
# Made-up texts: frequent and rare phrases, breaks, odd spaces, nulls, repeats and one long text without breaks.
DOCS = [("".join(w + _rng.choice([" ", "  ", "\t", ", ", ".", "\n", " ", " ", " "]) for w in _rng.choice(_WORDS, n)), lang)
        for n, lang in [(300, "en"), (200, "de"), (900, None), (5, "und"), (3000, "en"), (40, "")]]
DOCS += [(None, "en"), ("", "en"), (" \t.,", "fr"), ("new york city " * 30, "en"), ("New York City. " * 12, "en"),
         ("to be or not to be " * 2000, "de"), DOCS[0], DOCS[0]]


def plain(docs, longest, least, covered=50):
    found = {}
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                found.setdefault(lang or ("und" if lang is None else ""), Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = set()
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        for p in frequent:
            a = f[p]
            if any(p == t[i:i + len(p)] and 100 * f[t] >= covered * a
                   for t in frequent if len(t) > len(p) for i in range(len(t) - len(p) + 1)):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.add((lang, " ".join(p), a, l, r, n, score))
    return rows


@pytest.mark.parametrize("longest, shard", [(3, 12 << 20), (3, 900), (4, 5000), (2, 900)])
def test_equal_to_plain_counting(spark, longest, shard):
    docs = spark.createDataFrame([(*d, 7) for d in DOCS], "text string, lang string, n int").coalesce(2)
    got = phrases.collocations(docs, longest=longest, shard_bytes=shard).collect()
    assert {tuple(r[:7]) for r in got} == plain(DOCS, longest, 10) and len(got) == len({(r.lang, r.phrase) for r in got})


def test_ranks(spark, tmp_path):
    spark.createDataFrame(DOCS, "text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    want = {}
    for row in sorted(plain(DOCS, 3, 10), key=lambda r: (-r[6], -r[2], r[1].encode())):
        want.setdefault(row[0], []).append(row[1])
    got = phrases.top_collocations(spark, str(tmp_path), most=5).orderBy("lang", "rank").collect()
    assert {(r.lang, r.rank, r.phrase) for r in got} == {
        (lang, i, p) for lang, ps in want.items() for i, p in enumerate(ps[:5], 1)}


def test_scores_are_exact_for_large_counts(spark):
    row = spark.sql("select (cast(4000000007 as decimal(38, 0)) * cast(4000000007 as decimal(38, 0)) * 1000000) div "
                    "(cast(4000000008 as decimal(38, 0)) * cast(9000000000 as decimal(38, 0))) as s").first()
    assert row.s == 10**6 * 4000000007**2 // (4000000008 * 9000000000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
