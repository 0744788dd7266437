"""Token ids and counts equal those of the tokenizer's own library."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import token_counts
from tickmove.llm.tables import read_documents
from tickmove.llm.tokenizers import SAFE_CUT, encoder, safe_pieces

ODD = ["", " ", "a  b", "a   b", " a ", "<|endoftext|> x <|endoftext|>y", "a\n b", "a \n \nb", "don't  's 's", "x   y",
       "日本 語", "\x1c a \x1c b", "tab\t x", "12 3456", "​ ́e", "long " * 40_000, "x" * 5_000, " " * 3_000]


def expected(path, texts):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_ids_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    assert [list(ids) for ids in encoder(path)(ODD)] == expected(path, ODD)


def test_cut_pieces_keep_every_id():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = encoder(path)
    text = " ".join(ODD[:-3]) * 5
    pieces = list(safe_pieces(text, 7))
    assert "".join(pieces) == text and len(pieces) > 10 and SAFE_CUT.search(text)
    assert [i for ids in encode(pieces) for i in ids] == expected(path, [text])[0]


def test_document_counts(spark):
    tables = tables_dir("odd")
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, tables).collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = {d: (len(t.encode()), len(ids), len(ids) > 512) for (d, t), ids in zip(texts.items(), expected(path, list(texts.values())))}
    assert {r.doc_id: tuple(r)[1:] for r in token_counts.document_token_counts(spark, tables).collect()} == want


def test_nulls_repeated_rows_and_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, [None, "one", "one"]).withColumnRenamed("lang", "n_tokens").withColumnRenamed("source", "doc")
    assert sorted(map(tuple, token_counts.token_counts(docs, path).collect())) == [(0, 0, 0), (1, 3, 1), (2, 3, 1)]
    assert token_counts.token_counts(docs.limit(0), path).count() == 0
