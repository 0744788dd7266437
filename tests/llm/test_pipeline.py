"""Every stage of the corpus pipeline takes effect."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm.tables import read_documents


def test_stages(spark):
    tables = tables_dir("sf0.01")
    docs, seen = read_documents(spark, tables), []
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables).cache()
        assert after.schema == docs.schema
        seen.append({r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    toxic, copies, near, personal = seen
    clean = [d for d, label in labels.items() if not label]
    assert sum(d in toxic for d in clean) >= 0.98 * len(clean)
    assert toxic > copies > near and near == personal
    assert docs.where("text like '%[email]%'").count() and not docs.where(r"text rlike '[a-z]@[a-z0-9]+\\.[a-z]'").count()
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == near


def test_edited_and_extended_texts_are_near_duplicates(spark):
    # made up for the test
    base = [f"word{i}" for i in range(200)]
    edited, rewritten = ([f"{step}new{i}" if i % step == 20 else w for i, w in enumerate(base)] for step in (50, 25))
    texts = [base, edited, base + [f"more{i}" for i in range(30)], rewritten]
    docs = documents(spark, [" ".join(words) for words in texts])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_no_rows(spark):
    docs = documents(spark, ["one text"])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables_dir("sf0.001")).count() == 0
