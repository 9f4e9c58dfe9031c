"""BPE with certain cuts against the tokenizer library on the same file."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from polyprism.llm import split_bpe

# Made-up texts: missing, blank, repeated, of odd characters, unassigned code points and very long words.
TEXTS = [None, "", " \t\n ", "a", "a", "Don't STOP, it'S O'Neill's ''s!!!", "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>",
         "ΑΣ Σ ΟΔΟΣ İstanbul ﬁ Å K é é ́x", "中文字漢字かな 한국어 🙂🙂 👨‍👩‍👧", "１２３ ½ 123 4.5", "\x00\x1c\x85\xa0x y՘z \U00011de0a",
         "a" * 5000, "ab" * 3000 + "!", " ".join(f"word{i % 977}ing" for i in range(60_000)), "qxzjkvw" * 40]


@pytest.fixture(scope="module")
def path():
    return split_bpe.tokenizer_in()


def test_tokens_equal_those_of_the_library(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = split_bpe.add_tokens(docs, path).orderBy("doc_id").collect()
    assert [r.text for r in rows] == TEXTS and {r.ids for r in rows} == {"kept"}
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens.ids == ids
        assert bytes(row.tokens.packed) == np.array(ids, "<u4").tobytes()
        assert row.tokens.decoded == library.decode(ids, skip_special_tokens=False)


def test_cuts_never_part_a_token(path):
    tokenizer, library = split_bpe.SplitBpe(path), Tokenizer.from_file(path)
    assert 0.5 < 1 - tokenizer.joins.mean() < 1
    for word in list(library.get_vocab())[::97]:
        data = [tokenizer.byte_of[c] for c in word.removesuffix("</w>") if c in tokenizer.byte_of]
        assert tokenizer.joins[data[:-1], data[1:]].all()


def test_digests(spark, tmp_path, path):
    library = Tokenizer.from_file(path)
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in split_bpe.token_digests(spark, str(tmp_path)).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_no_documents(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert split_bpe.add_tokens(docs, path).collect() == []


def test_other_kinds_of_file_are_refused():
    with pytest.raises(ValueError):
        split_bpe.SplitBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
