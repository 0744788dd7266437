"""Ids equal those of the reference library, and decode to the text again."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import byte_bpe
from tickmove.llm.tables import read_documents
from tickmove.llm.tokenizers import SPLIT_PATTERN

NAMES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def rank_file(name=NAMES[1]):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name):
    with open(rank_file(name), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", NAMES)
def test_ids_equal_the_library(name):
    rng = random.Random(1)
    texts = ["", " ", "a  b\n\n c", "don't <|endoftext|>", "日本語のテキスト", "naïve Straße ñandú", "🙂🙃 \x00\x7f", "x" * 3000, "ab" * 700, "9" * 100]
    texts += ["".join(rng.choices("abcdeé ñ中\n.,!1 the", k=rng.randrange(200))) for _ in range(300)]
    bpe, want = byte_bpe.load_ranks(rank_file(name)), library(name)
    for _ in range(2):  # the second time from memory
        ids = bpe.encode(texts)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [want.encode_ordinary(t) for t in texts]
    assert [bpe.decode(i).decode() for i in ids] == texts


def test_long_unbroken_runs():
    rng = random.Random(2)
    texts = ["ab" * 50_000, "a" * 100_001, "".join(rng.choices("etaoinshrdlu", k=100_000)), "é中🙂" * 9000, "=-" * 20_000, " " * 50_000 + "x", "7" * 2049]
    bpe, want = byte_bpe.load_ranks(rank_file()), library(NAMES[1])
    ids = bpe.encode(texts)
    for text, found in zip(texts, ids):
        assert np.array_equal(np.frombuffer(found, "<u4"), want.encode_ordinary(text)), text[:10]
        assert bpe.decode(found).decode() == text


def test_documents(spark):
    tables, want = tables_dir("odd"), library(NAMES[1])
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.document_round_trip(spark, tables).collect()}
    for row in read_documents(spark, tables).collect():
        ids = want.encode_ordinary(row.text or "")
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), (row.text or "").encode())]
        assert got.pop(row.doc_id) == (len(ids), *digests)
    assert not got


def test_nulls_repeated_rows_and_no_rows(spark):
    docs = documents(spark, [None, "two words", "two words"]).withColumnRenamed("lang", "ids").withColumnRenamed("source", "value")
    encoded = byte_bpe.encode(docs, rank_file())
    assert [len(r.ids) for r in encoded.orderBy("doc_id").collect()] == [0, 8, 8]
    assert [bytes(r.text) for r in byte_bpe.decode(encoded, rank_file()).orderBy("doc_id").collect()] == [b"", b"two words", b"two words"]
    assert byte_bpe.encode(docs.limit(0), rank_file()).count() == 0
