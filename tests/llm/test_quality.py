"""Text counts against plain Python, and verdicts on labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import quality
from tickmove.llm.tables import read_documents


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)


def test_text_counts(spark):
    odd = ["", "\n", "a", "\na\na\n", "a\n\na", " a\na\n a", "x " * 12, "é b\né b\r\né b", "a b c d e a b c d e f", "#|<", "A b c d e a b c d e", "w " * 30_000]
    texts = odd + [r.text or "" for r in read_documents(spark, tables_dir("odd")).collect()]
    got = quality.text_counts(pa.array(texts)).values()
    assert list(zip(*(v.tolist() for v in got))) == [plain_counts(t) for t in texts]
    assert all(len(v) == 0 for v in quality.text_counts(pa.array([], pa.string())).values())


def test_labelled_documents_are_told_apart(spark):
    tables = tables_dir("sf0.01")
    verdicts = {r.doc_id: r for r in quality.document_quality(spark, tables).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    good = [verdicts[d] for d, label in labels.items() if label == 1 and not verdicts[d].base_failed]
    bad = [verdicts[d] for d, label in labels.items() if label == 0]
    assert sum(r.kept for r in good) >= 0.98 * len(good)
    assert sum(r.kept for r in bad) <= 0.05 * len(bad)


def test_every_document_labelled_as_good_is_trusted(spark, tmp_path):
    # made up for the test
    docs = spark.range(45_000).selectExpr("id as doc_id", "concat(repeat('some words ', 5), id % 997, ' ', id % 31) as text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id % 2) as quality").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r.likeness for r in quality.document_quality(spark, str(tmp_path)).collect()}
    want = {r.doc_id: r.likeness for r in quality.judge(docs, docs.where("doc_id % 2 = 1")).collect()}
    assert got == want


def test_exact_rank(spark):
    values = [round(((i * 7919) % 1009) ** 3 / 1e6, 2) - 40 for i in range(3000)] + [1e6]
    rows = spark.createDataFrame([(v,) for v in values], "value double").repartition(7).cache()
    assert [quality.exact_rank(rows, k, gather=50) for k in (0, 3, 1700, 3000)] == [sorted(values)[k] for k in (0, 3, 1700, 3000)]


def test_verdicts_match_plain_ratios(spark):
    # made up for the test
    texts = [" ".join(f"{'good' if i % 3 else 'bad'}{(i * k) % 11}" for k in range(1, 13 + i % 5)) for i in range(60)]
    trusted = [t for i, t in enumerate(texts) if i % 3]

    def grams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    def shares(some):
        times = Counter(g for t in some for g in grams(t))
        return lambda g: (times[g] + quality.SMOOTHING) / (times.total() + quality.SMOOTHING * quality.BINS)

    good, every = shares(trusted), shares(texts)
    likeness = [sum(math.log(good(g) / every(g)) for g in grams(t)) / len(grams(t)) for t in texts]
    got = quality.judge(documents(spark, texts), documents(spark, trusted)).orderBy("doc_id").collect()
    assert [r.likeness for r in got] == pytest.approx(likeness, abs=0.02)  # a few n-grams may share a bin
    least = min(r.likeness for i, r in enumerate(got) if i % 3)
    assert [r.kept for r in got] == [not r.base_failed and r.likeness >= least for r in got]


def test_nulls_clashing_names_and_no_rows(spark):
    docs = documents(spark, [None, "one two three four five six seven eight nine ten"]).withColumnRenamed("lang", "bin").withColumnRenamed("source", "kept")
    got = quality.judge(docs, docs.limit(0)).orderBy("doc_id").collect()
    assert [(r.n_words, r.base_failed, r.kept) for r in got] == [(0, True, False), (10, False, True)]
    assert quality.judge(docs.limit(0), docs).count() == 0
