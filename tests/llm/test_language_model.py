"""The sharded model against the same estimates from plain dictionaries."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import language_model
from tickmove.llm.tables import read_documents


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def trigrams(found):
    return list(zip(["<start>", "<start>", *found], ["<start>", *found], found))


class PlainModel:
    def __init__(self, texts):
        self.words, triples = Counter(), Counter()
        for text in texts:
            found = tokens(text)
            self.words.update(found)
            triples.update(trigrams(found))
        pairs = Counter(t[1:] for t in triples)
        self.counts = [Counter(p[1:] for p in pairs), pairs, triples]
        self.cuts = [self.discounts(c) for c in self.counts]
        self.total, self.spread = Counter(), Counter()
        for counts, cut in zip(self.counts, self.cuts):
            for gram, n in counts.items():
                self.total[len(gram), gram[:-1]] += n
                self.spread[len(gram), gram[:-1]] += cut[min(n, 3)]

    @staticmethod
    def discounts(counts):
        times = Counter(counts.values())
        return language_model.discounts([times[k] for k in (1, 2, 3, 4)])

    def chance(self, *gram):
        """Probability of the last word after those before it."""
        lower = self.chance(*gram[1:]) if len(gram) > 1 else 1 / (len(self.words) + 1)
        context = len(gram), gram[:-1]
        if context not in self.total:
            return lower
        n = self.counts[len(gram) - 1][gram]
        return (n - self.cuts[len(gram) - 1][min(n, 3)] + self.spread[context] * lower) / self.total[context]

    def measure(self, text):
        found, n, v = tokens(text), sum(self.words.values()), len(self.words)
        base = sum(math.log10((self.words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in found)
        score = sum(math.log10(self.chance(*t)) for t in trigrams(found))
        return len(found), sum(self.words[w] > 0 for w in found), pytest.approx(base, rel=1e-9), pytest.approx(score, rel=1e-9)


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(language_model, "FLUSH_TOKENS", 200)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 500)
    monkeypatch.setattr(language_model, "SHARD_WORDS", 16)
    monkeypatch.setattr(language_model, "FREQUENT", 60)


def test_scores_match_a_plain_model(spark, small_shards):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.expovariate(0.1))}" for _ in range(rng.randrange(60))) for _ in range(80)]
    asked = [*texts[:20], None, "", "never seen W1", "w1 never w1 w2"]
    model = language_model.train(documents(spark, texts))
    plain = PlainModel(texts)
    got = {r.doc_id: tuple(r)[1:] for r in language_model.score(documents(spark, asked), model).collect()}
    assert got == {i: plain.measure(t) for i, t in enumerate(asked)}
    for before in [("<start>", "<start>"), ("<start>", "w1"), ("w2", "w1"), ("w1", "w30"), ("w1", "never")]:
        assert sum(plain.chance(*before, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_documents(spark):
    tables = tables_dir("odd")
    texts = {r.doc_id: r.text for r in read_documents(spark, tables).collect()}
    out = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in texts}
    plain = PlainModel(t for d, t in texts.items() if not out[d])
    n = sum(plain.words.values())
    got = {r.doc_id: r for r in language_model.document_scores(spark, tables).collect()}
    assert got.keys() == texts.keys()
    for doc in sorted(texts)[::10]:
        known = plain.measure(texts[doc])
        assert tuple(got[doc])[1:] == (out[doc], *known[:2], n, *known[2:])


def test_no_training_rows_and_clashing_names(spark):
    docs = documents(spark, ["a b", None]).withColumnRenamed("lang", "word").withColumnRenamed("source", "doc")
    model = language_model.train(docs.limit(0))
    assert sorted(map(tuple, language_model.score(docs, model).collect())) == [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]
    assert language_model.score(docs.limit(0), language_model.train(docs)).count() == 0


def test_tables_are_small_and_find_every_key(tmp_path):
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(-1 << 63, (1 << 63) - 1, 100_000))
    values = np.arange(len(keys))[:, None] % 200 + 1
    tables = {3: tuple(language_model._save_table(str(tmp_path), keys, values))}
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 6 * len(keys)
    asked = rng.permutation(np.concatenate([keys, rng.integers(-1 << 63, (1 << 63) - 1, 10_000)]))
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    want = np.where(keys[place] == asked, values[place, 0], 0)
    assert (language_model._find(tables, np.full(len(asked), 3), asked, 1)[:, 0] == want).all()
    assert not language_model._find(tables, np.full(len(asked), 4), asked, 1).any()


def test_blocks_hold_their_rows():
    rows = np.array([[0, 5, 5, 1 << 40], [9, 0, 1 << 50, 3]])
    assert (language_model.unpacked(language_model.packed(rows), rows.shape) == rows).all()
