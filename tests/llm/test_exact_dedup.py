"""Groups of equal texts, against reference SQL and hand-made rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import tables_dir
from tests.llm.rows import SCHEMA, documents
from tickmove.llm import exact_dedup


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_copies_match_sql(spark, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(tables_dir(scale), 'documents.parquet')}'")
    want = con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    got = exact_dedup.document_copies(spark, tables_dir(scale)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_white_space_nulls_and_long_texts(spark):
    long = "word " * 50_000
    docs = documents(spark, ["a  b", "a\tb", None, "", " ", "a b ", long, long + "x", long, "same start " * 9 + "1", "same start " * 9 + "2"])
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.copies(docs).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (2, 2), 3: (2, 2), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (7, 1), 8: (6, 2), 9: (9, 1), 10: (10, 1)}


def test_only_possible_copies_are_hashed_in_full(spark):
    docs = documents(spark, ["alone", "twin", "twin", "a text of its own length"])
    assert {r.doc_id for r in exact_dedup.copies(docs).where("text_sha256 is not null").collect()} == {1, 2}


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = [(1, "x", "en", None, 5), (1, "x", "en", None, 5), (1, "y", None, "s", 5), (None, "x", None, None, None), (None, "z", "a", "b", 1), (0, "y ", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "keep_id").withColumnRenamed("lang", "bits")
    kept = exact_dedup.without_copies(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id, r.text) for r in kept.where("doc_id is not null").collect()) == [(0, "y "), (1, "x"), (1, "y")]
    assert [r.text for r in kept.where("doc_id is null").collect()] == ["z"]


def test_no_rows(spark):
    docs = documents(spark, [])
    assert exact_dedup.copies(docs).count() == 0
    assert exact_dedup.without_copies(docs).count() == 0
