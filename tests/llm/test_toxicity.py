"""The clause grammar, and accuracy on documents held out from training."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.conftest import tables_dir
from tests.llm.rows import documents
from tickmove.llm import toxicity


@pytest.fixture(scope="module")
def model(spark):
    # sentences made up for the test
    rows = [(i, f"n{i} the {'foolish clod' if i % 4 == 0 else 'quiet day'} went by", int(i % 4 == 0)) for i in range(200)]
    return toxicity.learn(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))


def test_clauses_count_as_a_whole(model):
    texts = ["you clod", "a clod", "he said a clod", "not a clod", "not. a clod", "a quiet day", "", "he will hurt you", "you: a clod"]
    you, plain, said, denied, apart, quiet, empty, threat, split = model.evidence(pa.array(texts))[:, 1]
    assert you > plain > said > denied > 0 == quiet == empty < threat
    assert apart == split == plain


def test_held_out_documents(spark):
    tables = tables_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    toxic, clean = ([r.predicted for r in rows if labels[r.doc_id] == k] for k in (1, 0))
    # a few texts labelled as toxic hold no word that would tell
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_nulls_clashing_names_and_no_rows(spark, model):
    docs = documents(spark, [None, "foolish clod", "", "fine"]).withColumnRenamed("lang", "score").withColumnRenamed("source", "doc")
    scores = [r.score for r in toxicity.score(docs, model).orderBy("doc_id").collect()]
    assert scores[1] > 0.5 > scores[0] == scores[2] == scores[3]
    kept = toxicity.without_toxic(docs, model)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    none = toxicity.learn(docs.limit(0).selectExpr("doc_id", "text", "1 as toxic"))
    assert toxicity.score(docs, none).where("score < 0.5").count() == 4
    assert toxicity.score(docs.limit(0), none).count() == 0
