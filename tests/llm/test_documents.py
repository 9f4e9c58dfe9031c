"""Text measures of single documents against plain versions of the same rules."""

import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece

from polyprism.llm import language_id, pieces, quality, token_counts, toxicity
from polyprism.llm.words import texts_of

# Made-up texts: missing, blank, repeated, of odd characters, and one very long.
TEXTS = [None, "", " \t\n ", "a", "one two three four five six seven eight nine ten eleven",
         "so it goes on and " * 9, "a line with words\n\na line with words\n \na line", "# * $ 100% & | <b> naïve café\r\n\x0b\x0cend",
         "日本語 の テキスト 🙂🙂 ▁mark  no-break", "x" * 300 + "  two  spaces ", "Don't STOP\x00now…",
         " ".join(f"w{i % 977}" for i in range(60_000)), "a"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_repetition_counts(docs):
    rows = quality.add_repetition(docs).orderBy("doc_id").collect()
    assert [tuple(r.repetition[:5]) for r in rows] == [counts(t) for t in TEXTS]
    assert all(r.n_words == "kept" for r in rows)
    assert [r.doc_id for r in rows if r.repetition.kept] == [r.doc_id for r in quality.drop_repetitive(docs).collect()] == [4, 7]
    assert quality.drop_repetitive(docs).columns == docs.columns


def test_pieces_equal_those_of_the_library(docs, model_path):
    sp = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for row in pieces.add_pieces(docs, model_path).collect():
        ids = sp.encode(row.text or "")
        assert row.pieces.ids == ids
        assert row.pieces.decoded == sp.decode(ids)


def test_token_counts_equal_the_best_of_all_cuts():
    scores = {"▁": -3.0, "▁a": -2.5, "a": -2.2, "b": -2.4, "ab": -2.9, "ba": -3.3, "aba": -4.1, "▁ab": -4.9}
    unigram = token_counts.Unigram(scores)

    def best(word):
        cuts = []
        for marks in product([0, 1], repeat=len(word) - 1):
            edges = [0, *(i + 1 for i, m in enumerate(marks) if m), len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in scores or len(p) == 1 for p in parts):
                cuts.append((sum(scores.get(p, unigram.missing * len(p.encode())) for p in parts)))
        return max(cuts)

    texts = ["".join(w) for n in range(1, 7) for w in product("abé", repeat=n)]
    got = unigram.measure(pa.array([*texts, None, "", "a b  a"]))
    assert np.allclose(got[:len(texts), 2], [best("▁" + t) for t in texts])
    assert got[-3:, :2].tolist() == [[0, 0], [0, 0], [3, 4]]
    long = "ab" * token_counts.LONG_WORD
    assert unigram.measure(pa.array([long]))[0, 1:].tolist() == pytest.approx(list(unigram._forward("▁" + long))[::-1])


def test_token_counts_in_spark(docs, model_path):
    rows = token_counts.add_token_counts(docs, model_path).orderBy("doc_id").collect()
    assert [r.tokens.n_words for r in rows] == [counts(t)[0] for t in TEXTS]
    assert all((r.tokens.n_tokens > 0) == (r.tokens.n_words > 0) for r in rows)


def test_lexicon_finds_terms_beginnings_and_misspellings():
    lexicon = toxicity.Lexicon({"stupid": 4.0, "dumb": 2.0}, {"idio": 3.0})  # made-up lexicon
    assert [lexicon.find(w) for w in ("stupid", "idiotic", "dumb")] == [4, 3, 2]
    assert {lexicon.find(w) for w in ("stuupid", "stupd", "stupit", "stupi", "stupids")} == {2}
    assert {lexicon.find(w) for w in ("dumc", "study", "tupid", "", "s", "idol")} == {0}
    mass, words = toxicity.weigh(texts_of(pa.array(["you are stupid", 'he wrote "stupid" there', None, ""])), lexicon)
    assert mass.tolist() == [4, 4 * toxicity.QUOTED_SHARE, 0, 0] and words.tolist() == [3, 4, 0, 0]


def test_apostrophes_dashes_and_finished_quotations_do_not_hide_an_insult():
    # Made-up texts with the marks of printed ones.
    lexicon = toxicity.Lexicon({"stupid": 4.0, "größe": 2.0}, {})
    plain = ["you don’t see it, stupid, but it’s true", 'he said "hi", stupid, and "bye"', "«so» stupid «there»",
             "you—stupid—man", "¡stupid!", "stupid\u00a0man", "stupid…", "😀stupid", "the stupid’s “word”"]
    quoted = ["he wrote “stupid” there", "„du stupid“", "‘stupid’ isn’t nice", "«how stupid»", "»stupid«", "“it’s stupid” he said"]
    mass, _ = toxicity.weigh(texts_of(pa.array(plain + quoted + ["die Größe", "日本語", "—"])), lexicon)
    assert mass.tolist() == [4] * len(plain) + [4 * toxicity.QUOTED_SHARE] * len(quoted) + [2, 0, 0]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        row, last = [i], row
        for j, d in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return row[-1]


def test_automaton_finds_the_words_within_one_edit():
    rng = np.random.default_rng(11)
    draw = lambda n: {"".join(rng.choice(list("abc"), rng.integers(4, 9))) for _ in range(n)}
    terms = draw(30)
    lexicon = toxicity.Lexicon({t: 4.0 for t in terms}, {})
    for word in draw(1500) | terms:
        near = any(len(t) >= toxicity.MISSPELLED_LETTERS and t[0] == word[0] and edit_distance(word, t) == 1 for t in terms)
        assert lexicon.find(word) == (4 if word in terms else 4 * toxicity.MISSPELLED_SHARE if near else 0), word


def test_misspelled_beginnings_count():
    lexicon = toxicity.Lexicon({}, {"moron": 4.0, "idio": 3.0})  # made-up lexicon and misspellings
    assert [lexicon.find(w) for w in ("moronic", "morronic", "moonic", "maronity")] == [4, 2, 2, 2]
    assert {lexicon.find(w) for w in ("morose", "moro", "idol", "ideotic", "mourning")} == {0}
    forms = [("idiot", 40), ("idiots", 40), ("idiotic", 40), ("idiocy", 40)]  # one family, no form of which prevails
    counts = pd.DataFrame([(t, False, n, 0) for t, n in forms] + [("idio", True, 160, 0), ("idiot", True, 120, 0)],
                          columns=["term", "stem", "toxic", "clean"])
    family = toxicity._lexicon(counts)
    assert family.find("idiotism") > family.find("idjots") > 0


def test_rare_terms_with_clear_evidence_are_learned(spark):
    # Made-up texts: one insult in most toxic ones, another in 8 of 600, and a word that 4 hold by chance.
    texts = [(i, 1, "you nitwit" if i >= 12 else "you blockhead" if i >= 4 else "you nitwit by the lighthouse") for i in range(600)]
    texts += [(i, 0, f"you and number {i}") for i in range(600, 3000)]
    rows = spark.createDataFrame(texts, "id long, label int, text string")
    lexicon, _ = toxicity.fit(rows.select("id", "text"), rows.select("id", "label"))
    assert lexicon.find("nitwit") > lexicon.find("blockhead") > 0 == lexicon.find("lighthouse")
    assert toxicity.fit(rows.select("id", "text"), rows.where("label = 0").select("id", "label"))[0].find("nitwit") == 0


def test_toxic_texts_score_higher_when_held_out(spark, data_root):
    data = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "toxic").distinct()
    rows = toxicity.document_toxicity(spark, data).where("held_out").join(truth, "doc_id").toPandas()
    toxic, clean = rows[rows["toxic"] == 1]["score"], rows[rows["toxic"] == 0]["score"]
    assert toxic.mean() > 0.5 > clean.mean() and rows["score"].between(0, 1).all()


def test_languages_of_held_out_texts(spark, data_root, docs):
    data = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{data}/documents.parquet").where("lang is not null").select("doc_id", "lang").distinct()
    rows = language_id.document_languages(spark, data).where("held_out").join(truth, "doc_id").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.85
    odd = language_id.add_language(docs, None).select("language.lang", "language.score").distinct().collect()
    assert [tuple(r) for r in odd] == [("und", 0.0)]


def test_empty_tables(docs, model_path):
    none = docs.where("doc_id < 0")
    assert quality.add_repetition(none).count() == 0
    assert pieces.add_pieces(none, model_path).count() == 0
    assert token_counts.add_token_counts(none, model_path).count() == 0
    assert language_id.add_language(none, None).count() == 0
