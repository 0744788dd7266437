"""Alignments against a walk over every byte, with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import token_alignment
from tickmove.llm.tables import read_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [None, "", " ", "a", "a  b", "x▁y", "<|endoftext|> <s> </s>", "\U0001F600 é́ 日本", "\x00\x01", "one\n\n\n two\t\t", "  nb",
       "long word " * 20_000, "x" * 50_000, " " * 70_000 + "end"]


def brute_force(texts: dict) -> dict:
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    held, counts = {}, Counter()
    for doc, text in texts.items():
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        one = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if text else []
        two = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode())
               for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text or ""))]
        if any(b"".join(p for _, p in side) != f" {text}".encode() for side in (one, two)):
            held[doc] = None
            continue
        owner = [[k for k, (_, p) in enumerate(side) for _ in p] for side in (one, two)]
        links = sorted(set(zip(*owner)))
        ends = [set(np.cumsum([len(p) for _, p in side]).tolist()) for side in (one, two)]
        cuts, groups, start = sorted(ends[0] & ends[1]), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(side[k][0]) for k in dict.fromkeys(o[start:cut])) for side, o in zip((one, two), owner)))
            start = cut
        ids = [(one[i][0], two[j][0]) for i, j in links]
        held[doc] = (len(one), len(two), len(cuts), ids, hashlib.sha256(";".join(groups).encode()).hexdigest())
        counts.update(set(ids))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return {doc: (0, 0, 0, 0, 0, 0, "") if h is None else (*h[:3], len(h[3]), sum(counts[p] == best[p[0]] for p in h[3]), sum(counts[p] for p in h[3]), h[4])
            for doc, h in held.items()}


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_TOKENS", 50)
    docs = documents(spark, ODD).withColumnRenamed("lang", "a").withColumnRenamed("source", "n_a")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.alignments(docs, *FILES).collect()}
    assert got == brute_force(dict(enumerate(ODD)))


def test_documents(spark):
    tables = tables_dir("odd")
    texts = {r.doc_id: r.text for r in read_documents(spark, tables).collect()}
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.document_alignments(spark, tables).collect()}
    assert got == brute_force(texts) and sum(r[0] > 0 for r in got.values()) > 100


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, ["one two", None])
    twice = docs.union(docs).union(docs.selectExpr("null", "text", "lang", "source", "n_chars"))
    rows = token_alignment.alignments(twice, *FILES).collect()
    assert len(rows) == 6 and {(r.doc_id, r.count_sum == 3 * r.n_links) for r in rows} == {(0, True), (1, True), (None, True)}
    assert token_alignment.alignments(docs.limit(0), *FILES).count() == 0


def test_galloping_finds_every_place():
    rng = np.random.default_rng(5)
    ends = np.unique(rng.integers(0, 10_000, 700))
    asked = rng.integers(0, ends[-1] + 1, 900)
    for guess in (np.zeros(900, int), np.full(900, len(ends) - 1), rng.integers(0, len(ends), 900)):
        assert (token_alignment.gallop(asked, guess, ends) == np.searchsorted(ends, asked)).all()
