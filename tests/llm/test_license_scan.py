"""License scans against a comparison of every block with every template."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import license_scan
from tickmove.llm.tables import read_documents


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def pairs(held: list[str]) -> set:
    return set(zip(held, held[1:]))


def brute_force(text: str | None, percent: int = 90) -> tuple:
    held = words(text)
    places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(held)) if held[i:i + len(phrase.split())] == phrase.split()]
    base, shares = {label for _, label in places}, {}
    step = max(len(pairs(words(t))) for _, t in license_scan.TEMPLATES)
    for start in range(0, len(held), step):
        block = pairs(held[start:start + 2 * step + 1])
        for label, template in license_scan.TEMPLATES:
            whole = pairs(words(template))
            if 100 * len(block & whole) >= percent * len(whole):
                shares[label] = max(shares.get(label, 0), len(block & whole) / len(whole))
    at = [i for i, _ in places]
    return (len(held), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | shares.keys())),
            1.0 if base else max(shares.values(), default=0.0))


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_documents(spark, table):
    tables = tables_dir(table)
    texts = {r.doc_id: r.text for r in read_documents(spark, tables).collect()}
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.document_licenses(spark, tables).collect()}
    assert got == {doc: brute_force(text) for doc, text in texts.items()}
    assert {"mit", "apache-2.0"} <= {label for r in got.values() for label in r[5].split(",")}


def test_edited_notices_in_long_texts(spark):
    """Notices with words changed, left out and added, between words made up for the test."""
    rng, texts = random.Random(3), []
    for _, template in license_scan.TEMPLATES * 8:
        notice = template.split()
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(notice))
            notice[i:i + 1] = rng.choice([[], ["other"], [notice[i], "very"]]) or ["x"]
        around = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(200))]
        cut = rng.randrange(len(around) + 1)
        texts.append(" ".join(around[:cut] + notice + around[cut:]))
    texts += [None, "", "cc", "CC\nby", "all rights", "reserved", "cc by " * 100_000, "x" * 300_000]
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan(documents(spark, texts)).collect()}
    assert got == {i: brute_force(text) for i, text in enumerate(texts)}
    assert len({r[6] for r in got.values()}) > 3


def test_repeated_rows_clashing_names_and_no_rows(spark):
    docs = documents(spark, ["The MIT License", None]).withColumnRenamed("lang", "row").withColumnRenamed("source", "blocks")
    twice = docs.union(docs).union(docs.selectExpr("null", "text", "row", "blocks", "n_chars"))
    rows = sorted(((r.doc_id, r.labels) for r in license_scan.scan(twice).collect()), key=str)
    assert rows == [(0, "mit"), (0, "mit"), (1, ""), (1, ""), (None, ""), (None, "mit")]
    assert license_scan.scan(docs.limit(0)).count() == 0
