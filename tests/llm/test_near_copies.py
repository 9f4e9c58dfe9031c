"""Near-copy groups against a comparison of all pairs."""

import random
import re

import pytest

from polyprism.llm.graph import components
from polyprism.llm.near_copies import drop_near_copies, near_copy_groups


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    """Smallest id of each row's group, from all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    top = {i: i for i, _ in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if None not in (a, b) and x and y and 100 * len(x & y) >= 80 * len(x | y):
                a2, b2 = find(a), find(b)
                top[max(a2, b2)] = min(a2, b2)
    return {i: find(i) for i in top}


def made_up_texts(seed):
    """Families of edited copies, texts that share a long passage, short and odd texts; all made up."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randrange(2, 6)))
    passage = [word() for _ in range(40)]
    texts = ["", None, " \t\n", "a b", "A  B", "b a", "a b c d e", "a b c d e f", "x " * 500]
    for size in (1, 2, 9, 40):
        base = [word() for _ in range(r.randrange(60, 200))]
        for _ in range(size):
            copy = list(base)
            for _ in range(r.randrange(0, 5)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            texts.append(" ".join([word() for _ in range(r.randrange(5, 30))] + passage))
    return texts + texts[-5:]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = list(enumerate(made_up_texts(seed)))
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, n string").repartition(3)
    got = near_copy_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == brute(rows)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in rows}


def test_rows_without_or_with_repeated_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (3, text), (5, "other words"), (5, text), (None, None)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect())
    assert got == [(0, 0, None), (0, 3, None), (3, 3, 3), (5, 1, 3), (5, 3, 3)]
    assert drop_near_copies(docs).count() == 3


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
