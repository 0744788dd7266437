"""Checked formats against plain scans of whole texts, and candidates chosen by the trees."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import boosting, personal_data
from tickmove.llm.tables import read_documents


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    """The four patterns over the whole text, as they are defined."""
    found = [(m.start(), "email", m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), "ip", m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), "card", m.end()))
    found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[1])))


# made up for the test
ODD = ["", "a@b", "a@b.c", "x.y@z.w@q.r.s", "@@a@b.co @", "1.2.3.4.5.6.7.8", "300.1.2.3 1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
       "+1 (456) 555-2186 4111111111111111", "+1+22 333 444 55 66", "1.2.3.4@host.org", "é+49 30 1234567 é", "12.34.56.78-9", "+12345678901234567890", "1 2.3.4.5",
       "0" * 40, "٣٣٣ 1.2.3.4", "a@b.c" * 300, "a@b.c_d@e.f", "001.0255.2.256 000.1.02.0255", "@x.y a@b.c@d.e.f@g.h", "a@-.-", "1.2.3.4.5 .6.7.8.9"]


def test_checked_spans():
    for text in ODD:
        assert [(s, k, e) for s, e, k in personal_data.checked_spans(text)] == plain_spans(text), text[:40]


def test_very_long_runs_take_no_more_than_moments():
    """Runs made up for the test: patterns that start again at every sign would need minutes."""
    began = time.monotonic()
    assert personal_data.checked_spans("7" * 5_000 + ".1.1.1 x") == [] and personal_data.checked_spans("0" * 5_000 + "7.1.1.1")[0][2] == "ip"
    redactor = personal_data.Redactor(boosting.Trees(9.0, np.zeros((0, 7), int), np.zeros((0, 7)), np.zeros((0, 8))), 0.5)
    for text in ("7" * 100_000, "x@" + "a" * 100_000, "a" * 100_000 + "@", "a." * 50_000 + "@b", "1." * 50_000, "+1" * 50_000, "key=ab12cd34ef56 a@b.org " * 5_000):
        spans = redactor.spans([text])[0]
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert len(spans) == 10_000 and time.monotonic() - began < 20


def test_documents(spark):
    tables = tables_dir("odd")
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, tables).collect()}
    got, more = {r.doc_id: r for r in personal_data.document_personal_data(spark, tables).collect()}, 0
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        spans, row = plain_spans(text), got[doc]
        base = [f"{k}:{s}:{e}" for s, k, e in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in personal_data.KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        every = row.spans.split(",") if row.spans else []
        assert set(base) <= set(every)
        more += len(every) - len(base)
        # every password is among the further spans
        for m in re.finditer("password=([0-9a-f]{18})", text):
            assert f"secret:{m.start(1)}:{m.end(1)}" in every
    assert more > 0


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(int)
    trees = boosting.fit(x[:1000], y[:1000])
    assert ((trees.probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95


def test_redaction_nulls_and_no_rows(spark):
    docs = documents(spark, [None, "", "write a@b.org or 1.2.3.4!", "x " * 60_000 + "a@b.org"]).withColumnRenamed("lang", "spans").withColumnRenamed("source", "doc")
    redactor = personal_data.learn(docs)
    clean = personal_data.redacted(docs, redactor)
    assert clean.schema == docs.schema
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [None, "", "write [email] or [ip]!", "x " * 60_000 + "[email]"]
    assert personal_data.find(docs.limit(0), personal_data.learn(docs.limit(0))).count() == 0


def test_every_candidate_counts(spark):
    """Keys made up for the test: more documents than any sample would hold, and each of them is counted."""
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('token=ab12cd34ef56ab78 or 12 34 56 78 nr', id % 7) as text")
    seen = personal_data.patterns(docs).groupBy("kept").sum("n", "y").collect()
    assert sum(r["sum(n)"] for r in seen) == 24_000 and sum(r["sum(y)"] for r in seen) == 12_000
    assert 0.15 < next(r["sum(n)"] for r in seen if r.kept) / 24_000 < 0.25
