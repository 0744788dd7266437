"""Sequences hold every token once, without gaps or padding."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import packing
from tickmove.llm.tables import read_documents


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents(spark):
    tables = tables_dir("odd")
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, tables).collect()}
    ids = [e.ids + [0] for e in Tokenizer.from_file(tokenizer_file()).encode_batch(list(texts.values()), add_special_tokens=False)]
    want = dict(zip(texts, ids))
    ends, sequences = defaultdict(int), defaultdict(int)
    rows = packing.packed_documents(spark, tables).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        ends[r.doc_id] += r.length
    assert ends == {d: len(i) for d, i in want.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())
    assert sum(n == 1024 for n in sequences.values()) > 0.9 * len(sequences)


def test_the_curve_visits_every_cell_and_moves_by_one():
    for n, bits in [(2, 4), (3, 3), (4, 2)]:
        cells = np.array(list(itertools.product(range(1 << bits), repeat=n)))
        keys = packing.hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_texts_with_the_same_words_are_neighbours():
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"{c}{i}" for i in range(20)], k=300)) for c in "ab" * 10]
    keys = packing.hilbert_key(packing.points(pa.array(texts)), packing.BITS)
    order = np.argsort(keys) % 2
    assert np.count_nonzero(np.diff(order)) <= 4


def test_nulls_long_texts_repeated_rows_and_no_rows(spark):
    docs = documents(spark, [None, "", "word " * 30_000, None]).withColumnRenamed("lang", "ids").withColumnRenamed("source", "key")
    packed = packing.pack(docs.union(docs), tokenizer_file())
    total = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg({"ids": "count"}).toDF("doc_id", "n").collect()}
    assert total.keys() == {0, 1, 2, 3} and total[0] >= 2 and total[2] > 50
    assert packing.pack(docs.limit(0), tokenizer_file()).count() == 0
