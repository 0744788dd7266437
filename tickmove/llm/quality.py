"""Quality rules: counts that reveal broken texts, and likeness to trusted documents.

Words and word pairs are hashed into a fixed number of bins. The counts of the bins
over trusted documents and over the whole corpus make two multinomials; a text scores
the mean logarithm of their ratio over its own words and pairs, so its length doesn't
matter. Every document is judged by the same threshold, without chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm.filters import exactly_in
from tickmove.llm.tables import read_documents, stored, text_chunks
from tickmove.llm.words import SPACE, hash_spans, hash_words, mix, ngrams, runs, sums, utf8, word_bounds
from tickmove.sources.tables import table_path

#: Bins that n-grams are hashed into, and the longest n-gram.
BINS, ORDER = 1 << 16, 2
#: Count added to each bin, as a share of an even spread, so that rare n-grams say little.
SMOOTHING = 0.5
#: Precision of a bin's log ratio.
STEP = 2.0 ** -20
#: Share of the trusted documents that the threshold may reject.
TRUSTED_LOSS = 0.001
#: Texts with fewer words, or a larger percentage of words in repeated 5-word windows, fail.
MIN_WORDS, MAX_REPEATED, WINDOW = 10, 20, 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether its text holds it twice or more, and whether it is the first such."""
    own = mix(keys + np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at)) * np.uint64(0x9E3779B97F4A7C15))
    _, first, place, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return times[place] > 1, is_first


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of each text."""
    data, at = utf8(texts)
    starts, ends, words = word_bounds(data, at)

    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([breaks, at - 1]))
    first, last = edges[:-1] + 1, np.where(np.isin(edges[1:], breaks), edges[1:], edges[1:] + 1)
    full = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last = first[full], last[full]
    lines = np.searchsorted(first, at)
    again = ~_repeats(hash_spans(data, first, last, lower=False), lines)[1]

    windows, before = ngrams(hash_spans(data, starts, ends, lower=False), words, WINDOW)
    repeated = runs(words, WINDOW)[0][_repeats(windows, before)[0]]
    cover = np.zeros(len(starts) + WINDOW + 1, np.int64)
    cover[repeated] += 1
    cover[repeated + WINDOW] -= 1
    return {"n_words": np.diff(words), "word_chars": sums(~SPACE[data] & (data & 0xC0 != 0x80), at), "n_symbols": sums(_SYMBOL[data], at),
            "n_dup_lines": sums(again, lines), "n_repeat_words": sums(np.cumsum(cover)[:len(starts)] > 0, words)}


def _bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every n-gram of each text, text after text, and where each text starts."""
    words, at = hash_words(texts)
    parts = [ngrams(words, at, n) for n in range(1, ORDER + 1)]
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(before)) for _, before in parts])
    order = np.argsort(owner, kind="stable")
    grams = np.concatenate([grams for grams, _ in parts])[order]
    return (grams % np.uint64(BINS)).astype(np.int64), np.sum([before for _, before in parts], axis=0)


def bin_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bin occurs over all texts. Each task returns one array of BINS counts at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for _, texts in text_chunks(batches, "text"):
            total += np.bincount(_bins(texts)[0], minlength=BINS)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bin", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "bin bigint, n bigint")
    out = np.zeros(BINS, np.int64)
    for row in counted.groupBy("bin").agg(F.sum("n").alias("n")).collect():
        out[row.bin] = row.n
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Logarithm of each bin's probability among trusted texts over that in the corpus."""
    def share(counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (counts.sum() + SMOOTHING * BINS)
    # in whole steps, so that sums don't depend on which texts are measured together
    return np.round(np.log(share(trusted) / share(corpus)) / STEP) * STEP


def measured(docs: DataFrame, ratios: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, the counts of ``text_counts``, and likeness, the mean log ratio (0 without words).

    Null counts as empty. Other columns are not read.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            counts = text_counts(texts)
            bins, at = _bins(texts)
            likeness = sums(ratios[bins], at) / np.maximum(np.diff(at), 1)
            yield pa.record_batch([rows.column(0), *(pa.array(counts[n].astype(np.int64)) for n in names), pa.array(likeness)], ["doc", *names, "likeness"])

    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    kinds = ", ".join(f"{n} bigint" for n in names)
    return rows.mapInArrow(measure, f"doc {rows.schema['doc'].dataType.simpleString()}, {kinds}, likeness double").withColumnRenamed("doc", id)


def exact_rank(values: DataFrame, rank: int, gather: int = 10_000) -> float:
    """The number with ``rank`` smaller or equal ones before it in order, of a column ``value`` without nulls.

    Each pass counts values in 1,000 equal intervals and keeps the interval that holds
    the rank, until ``gather`` rows or one distinct value are left.
    """
    while True:
        low, high, n = values.agg(F.min("value"), F.max("value"), F.count(F.lit(1))).first()
        if low == high:
            return low
        if n <= gather:
            return sorted(r.value for r in values.collect())[rank]
        part = F.floor((F.col("value") - low) / (high - low) * 999)
        for found, count in sorted(map(tuple, values.groupBy(part).count().collect())):
            if rank < count:
                break
            rank -= count
        values = values.where(part == found)


def judge(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts and likeness of every document, base_failed, and kept.

    ``trusted`` holds the documents to resemble. The threshold is the likeness that all but
    TRUSTED_LOSS of them reach; without trusted documents, only the base rules reject.
    """
    ratios = log_ratios(bin_counts(trusted, text), bin_counts(docs, text))
    known = stored(measured(trusted, ratios, id, text).where(f"n_words >= {MIN_WORDS}").select(F.col("likeness").alias("value")), "trusted-likeness")
    n = known.count()
    least = exact_rank(known, int(TRUSTED_LOSS * n)) if n else None
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measured(docs, ratios, id, text).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("likeness") >= F.lit(float("-inf") if least is None else least))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, with all those labelled as good for trusted ones."""
    docs = read_documents(spark, tables_dir)
    good = spark.read.parquet(table_path(tables_dir, "labels")).where("quality = 1").select("doc_id").distinct()
    return judge(docs, exactly_in(docs.select("doc_id", "text"), "doc_id", good)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
