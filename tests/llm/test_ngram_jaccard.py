"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import ngram_jaccard
from tickmove.llm.tables import read_documents


def brute_force(texts: dict[int, str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    """Size and group of every text, comparing all pairs that have an n-gram in common."""
    sets = {}
    for doc, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {doc: doc for doc in sets}

    def root(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    holders = {}
    for doc, grams in sets.items():
        common = {}
        for gram in grams:
            for other in holders.setdefault(gram, []):
                common[other] = common.get(other, 0) + 1
            holders[gram].append(doc)
        for other, both in common.items():
            if 100 * both >= percent * (len(grams) + len(sets[other]) - both):
                low, high = sorted((root(doc), root(other)))
                group[high] = low
    return {doc: (len(grams), root(doc)) for doc, grams in sets.items()}


def edited_copies(rng: random.Random) -> list[str]:
    """Texts of many lengths, made up for the test, each with copies that have a few words changed."""
    vocabulary, out = [f"w{i}" for i in range(400)], []
    for size in [1, 2, 3, 8, 11, 12, 13, 19, 20, 21, 25, 30, 40, 60, 61, 90, 140, 300, 900]:
        for _ in range(4):
            base = rng.choices(vocabulary, k=size)
            for edits in range(5):
                words = list(base)
                for _ in range(edits * max(1, size // 90)):
                    i = rng.randrange(len(words))
                    words[i:i + 1] = rng.choice([[], ["new"], [words[i], "more"]]) or (["x"] if len(words) == 1 else [])
                out.append(" ".join(words))
    return out


@pytest.mark.parametrize("n,percent,few", [(3, 90, 32), (5, 80, 32), (5, 80, 2), (1, 90, 2), (2, 50, 3)])
def test_groups_match_all_pairs(spark, n, percent, few, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "BLOCK_NGRAMS", 1500)
    monkeypatch.setattr(ngram_jaccard, "FEW", few)
    monkeypatch.setattr(ngram_jaccard, "BLOCK_SKETCHES", 20)
    texts = edited_copies(random.Random(n)) + [None, "", " \n", "A b", "a B"]
    got = {r.doc_id: tuple(r)[1:] for r in ngram_jaccard.near_duplicates(documents(spark, texts), n, percent).collect()}
    assert got == brute_force(dict(enumerate(texts)), n, percent)


@pytest.mark.parametrize("percent", [50, 60, 80, 90, 95])
def test_linked_sets_share_more_entries_than_they_may_leave_out(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 90, 91, 139, 140, 500, 2000]:
        for _ in range(20):
            one = rng.integers(0, 1 << 64, size, np.uint64)
            gone = rng.integers(0, size * (100 - percent) // 100 + 1)
            new = rng.integers(0, 1 << 64, rng.integers(0, size * (100 - percent) // percent + 1), np.uint64)
            one, two = np.unique(one), np.unique(np.concatenate([one[gone:], new]))
            common = len(np.intersect1d(one, two))
            if 100 * common >= percent * (len(one) + len(two) - common) and not np.array_equal(one, two):
                (a, slack_a), (b, slack_b) = ngram_jaccard.index_entries(one, percent), ngram_jaccard.index_entries(two, percent)
                assert len(np.intersect1d(a, b)) > max(slack_a, slack_b), (size, gone, len(new))


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(1)
    for size in [1, 10, 300, 60_000]:
        one, two = (rng.integers(0, 1 << 64, size, np.uint64) for _ in range(2))
        two[:size // 2] = one[:size // 2]
        apart = np.abs(ngram_jaccard.sketch(one).astype(int) - ngram_jaccard.sketch(two)).sum()
        assert apart <= len(np.setxor1d(one, two))


def test_a_passage_in_most_documents_and_very_long_texts(spark):
    """Texts made up for the test: a third of each is one common passage, and two long ones almost equal each other."""
    rng = random.Random(6)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + [f"w{rng.randrange(5000)}" for _ in range(90)]) for _ in range(150)]
    texts += [text + " more" for text in texts[:40]]
    long = [f"v{rng.randrange(100_000)}" for _ in range(60_000)]
    texts += [" ".join(long), " ".join(long[500:])]
    got = {r.doc_id: tuple(r)[1:] for r in ngram_jaccard.near_duplicates(documents(spark, texts), 5, 80).collect()}
    assert got == brute_force(dict(enumerate(texts)), 5, 80)


def test_documents(spark):
    tables = tables_dir("odd")
    texts = {r.doc_id: r.text for r in read_documents(spark, tables).collect()}
    got = {r.doc_id: tuple(r)[1:] for r in ngram_jaccard.document_near_duplicates(spark, tables).collect()}
    assert got == brute_force(texts, 3, 90)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = documents(spark, ["a b c d", "A b c D", None], 5).withColumnRenamed("lang", "set").withColumnRenamed("source", "family")
    docs = docs.union(docs.selectExpr("if(doc_id = 6, null, doc_id)", "text", "set", "family", "n_chars"))
    got = sorted(map(tuple, ngram_jaccard.near_duplicates(docs).collect()), key=str)
    assert got == [(5, 2, 5), (5, 2, 5), (6, 2, 5), (7, 0, 7), (7, 0, 7), (None, 2, None)]
    assert ngram_jaccard.near_duplicates(docs.limit(0)).count() == 0
    assert sorted(r.doc_id or 0 for r in ngram_jaccard.without_near_duplicates(docs).collect()) == [0, 5, 5, 7, 7]
