"""Ranked search against scores computed for every item and document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import lexical_search
from tickmove.llm.tables import read_documents


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(items: dict, docs: dict, limit: int) -> set[tuple]:
    held = {doc: Counter(terms(text)) for doc, text in docs.items()}
    held = {doc: c for doc, c in held.items() if c}
    n, total, df = len(held), sum(c.total() for c in held.values()), Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = {}
        for t in terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            for doc, c in held.items():
                if t in c:
                    length = 25 + 75 * c.total() * n // total
                    scores[doc] = scores.get(doc, 0) + weight * (10**9 * c[t] // (1000 * c[t] + 8 * length))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:limit]
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)}
    return out


def items_of(spark, texts: list):
    return documents(spark, texts).selectExpr("doc_id as item_id", "text")


@pytest.mark.parametrize("slice_documents", [150, 4096])
def test_every_benchmark_item(spark, monkeypatch, slice_documents):
    monkeypatch.setattr(lexical_search, "SLICE_DOCUMENTS", slice_documents)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 15)
    tables = tables_dir("odd")
    items = {r.item_id: r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}
    docs = {r.doc_id: r.text for r in read_documents(spark, tables).collect()}
    got = lexical_search.benchmark_matches(spark, tables).collect()
    assert len(got) > 100 and set(map(tuple, got)) == brute_force(items, docs, 10) and len(got) == len(set(got))


def test_ties_odd_texts_and_clashing_columns(spark):
    texts = ["One two, TWO three", "two one two THREE", None, "", "é-é 3", "ten " * 300_000, "one", "one"]
    asked = [None, "", "two three", "É é 3 3 3", "ten ten", "none", "one"]
    docs = documents(spark, texts).withColumnRenamed("lang", "terms").withColumnRenamed("source", "slice")
    got = lexical_search.search(items_of(spark, asked), docs, 3).collect()
    assert set(map(tuple, got)) == brute_force(dict(enumerate(asked)), dict(enumerate(texts)), 3)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, ["a b", "a c", "d d", "e"])
    twice = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 1").selectExpr("null", "text", "lang", "source", "n_chars"))
    items = items_of(spark, ["a", "a"]).selectExpr("0L as item_id", "text")
    got = sorted(map(tuple, lexical_search.search(items, twice).collect()))
    assert [r[:3] for r in got] == [(0, 1, 0), (0, 1, 0), (0, 2, 1), (0, 2, 1)] and got[0][3] == 2 * got[2][3]
    assert lexical_search.search(items, docs.limit(0)).count() == 0
    assert lexical_search.search(items.limit(0), docs).count() == 0
