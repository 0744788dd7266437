"""The documents that match each item best by its terms, ranked over the whole corpus.

Terms are dealt out to owners by how common they are, the rarest first. Items travel in
bundles past one owner after the other. At each, a bundle meets the owner's postings and
adds their contributions to its accumulators, one whole number for each document that an
item has met. The rare terms set a high bar early, so most documents that hold only
common ones never enter, and those that can no longer reach it leave. Both follow from
bounds on what later owners can add, so the ranking is that of all documents.

Documents are dealt into slices of bounded size. A bundle visits every slice, and each
slice ranks its own documents before the slices' best ones are put together.

The score of a document sums, over an item's terms with repeats, the term's weight by
rarity times its saturating share in the document, which long documents reach later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmove.llm.tables import read_documents, stored, text_chunks
from tickmove.llm.words import hash_terms
from tickmove.sources.tables import table_path

#: Share of the documents that hold an owner's terms at most; the last owner has the rest.
OWNER_SHARES = (0.001, 0.01, 0.1)
OWNERS = len(OWNER_SHARES) + 1
#: Documents in a slice, and items in a bundle, about.
SLICE_DOCUMENTS, BUNDLE_ITEMS = 4096, 512
#: Bits of each set of terms that workers get, which bounds it to half a megabyte. Terms that
#: share a bit with one of the set pass as well, and then match no item.
TERM_BITS = 1 << 22
#: No term adds more than its weight times this.
MOST = 1_000_000

BUNDLE = ("slice int, bundle int, item_row bigint, item bigint, owners array<int>, terms array<bigint>, gains array<bigint>, "
          "docs array<bigint>, scores array<bigint>, bar bigint")


def lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a list column without nulls, and where each row starts in them (one more: the end)."""
    sizes = pa.compute.list_value_length(column).to_numpy()
    values = column.combine_chunks().flatten() if len(column) else pa.array([], column.type.value_type)
    return values.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(values: np.ndarray, sizes: list[int] | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def counted(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every distinct term of each text (of those in ``wanted``), and how many terms each text has in all."""
    terms, at = hash_terms(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    if wanted is not None:
        held = wanted[terms & np.uint64(TERM_BITS - 1)]
        terms, owner = terms[held], owner[held]
    distinct, place = np.unique(terms, return_inverse=True)
    pairs, times = np.unique(owner * len(distinct) + place, return_counts=True)
    text, term = np.divmod(pairs, max(1, len(distinct)))
    return text, distinct[term].view(np.int64), times, np.diff(at)


def item_terms(items: DataFrame, id: str, text: str) -> DataFrame:
    """(item_row, item, term, times) for every distinct term of every item."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            item, term, times, _ = counted(texts)
            yield pa.record_batch([rows.column(0).take(pa.array(item)), rows.column(1).take(pa.array(item)), pa.array(term), pa.array(times)],
                                  ["item_row", "item", "term", "times"])

    rows = items.select(F.monotonically_increasing_id().alias("item_row"), F.col(id).cast("bigint").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(read, "item_row bigint, item bigint, term bigint, times bigint")


def term_set(terms: DataFrame) -> np.ndarray:
    """A flag for each value that the last bits of a term can have; the set itself never leaves the executors."""
    slot = F.col("term").bitwiseAND(F.lit(TERM_BITS - 1)) + 1
    bits = terms.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(TERM_BITS, bool)
    for part, held in bits.collect():
        held = np.unpackbits(np.frombuffer(held, np.uint8), bitorder="little").astype(bool)
        out[(part - 1) * len(held):part * len(held)] = held
    return out


def corpus_counts(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(term, documents, terms): documents holding each term; the row without a term has the documents with any, and all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_chunks(batches, "text"):
            _, term, _, sizes = counted(part, wanted)
            terms, documents = np.unique(term, return_counts=True)
            yield pa.record_batch([pa.array([None, *terms.tolist()], pa.int64()), pa.array([int((sizes > 0).sum()), *documents.tolist()], pa.int64()),
                                   pa.array([int(sizes.sum())] + [0] * len(terms), pa.int64())], ["term", "documents", "terms"])

    partial = texts.select("text").mapInArrow(count, "term bigint, documents bigint, terms bigint")
    return partial.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms"))


def postings(texts: DataFrame, owned: list[np.ndarray], documents: int, terms: int, slices: int) -> DataFrame:
    """Per document, its slice, its length against the average, and for each owner the terms that it holds and how often."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_chunks(batches, "text"):
            text, term, times, sizes = counted(part, np.logical_or.reduce(owned))
            columns = [rows.column(0), rows.column(1), pa.array([25 + 75 * int(n) * documents // terms for n in sizes], pa.int64())]
            for flags in owned:
                mine = flags[term & (TERM_BITS - 1)]
                held = np.bincount(text[mine], minlength=len(part))
                columns += [list_array(term[mine], held), list_array(times[mine].astype(np.int32), held)]
            yield pa.record_batch(columns, names)

    lengths = [f"{name}_{k}" for k in range(len(owned)) for name in ("terms", "times")]
    names = ["doc", "slice", "length", *lengths]
    kinds = [f"{name} array<{'bigint' if name.startswith('terms') else 'int'}>" for name in lengths]
    dealt = texts.where("doc is not null").select("doc", F.pmod(F.xxhash64("doc"), F.lit(slices)).cast("int").alias("slice"), "text")
    return dealt.mapInArrow(read, ", ".join(["doc bigint", "slice int", "length bigint", *kinds]))


def passed(owner: int, limit: int):
    """The function that takes a bundle past an owner's postings for one slice."""
    def add(bundle: pa.Table, held: pa.Table) -> pa.Table:
        ids, place = np.unique(held["doc"].to_numpy(), return_inverse=True)
        terms, at = lists(held["terms"])
        times = lists(held["times"])[0].astype(np.int64)
        row = np.repeat(np.arange(len(place)), np.diff(at))
        share = 1000 * MOST * times // np.maximum(1, 1000 * times + 8 * held["length"].to_numpy()[row])
        order = np.argsort(terms, kind="stable")
        terms, place, share = terms[order], place[row][order], share[order]
        (owners, ends), (asked, _), (gains, _) = (lists(bundle[c]) for c in ("owners", "terms", "gains"))
        (docs, known), (scores, _) = lists(bundle["docs"]), lists(bundle["scores"])
        first, last = np.searchsorted(terms, asked, "left"), np.searchsorted(terms, asked, "right")
        out_docs, out_scores, bars = [], [], []
        for i, bar in enumerate(bundle["bar"].to_pylist()):
            mine = slice(ends[i], ends[i + 1])
            total = np.zeros(len(ids), np.int64)
            for t in np.flatnonzero(owners[mine] == owner) + ends[i]:
                np.add.at(total, place[first[t]:last[t]], share[first[t]:last[t]] * gains[t])
            rest = MOST * int(gains[mine][owners[mine] > owner].sum())
            met = np.flatnonzero(total)
            found, where = np.unique(np.concatenate([docs[known[i]:known[i + 1]], ids[met]]), return_inverse=True)
            score = np.zeros(len(found), np.int64)
            np.add.at(score, where, np.concatenate([scores[known[i]:known[i + 1]], total[met]]))
            if len(score) >= limit:
                bar = max(bar, int(np.partition(score, -limit)[-limit]))
            alive = score + rest >= bar
            found, score = found[alive], score[alive]
            if owner == OWNERS - 1:
                best = np.lexsort((found, -score))[:limit]
                found, score = found[best], score[best]
            out_docs.append(found)
            out_scores.append(score)
            bars.append(bar)
        sizes = list(map(len, out_docs))
        for name, values in (("docs", out_docs), ("scores", out_scores)):
            bundle = bundle.set_column(bundle.column_names.index(name), name, list_array(np.concatenate([np.zeros(0, np.int64), *values]), sizes))
        return bundle.set_column(bundle.column_names.index("bar"), "bar", pa.array(bars, pa.int64()))

    return add


def search(items: DataFrame, docs: DataFrame, limit: int = 10, item_id: str = "item_id", id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``item_id``, rank, ``id``, score): the ``limit`` best documents of each item with a score above 0, the highest first.

    Equal scores go by ascending id. Null, blank and unmatched items have no rows, and a null
    text has no terms. Items that repeat are ranked each on their own. Rows that repeat a
    document's id add their scores and are one result; rows without an id count in the
    statistics but are never found. Other columns are not read. ``text`` names the text of
    both tables.
    """
    spark = docs.sparkSession
    asked = stored(item_terms(items, item_id, text), "search-terms")
    texts = docs.select(F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    counts = stored(corpus_counts(texts, term_set(asked)), "term-counts")
    total = counts.where("term is null").first()
    documents, terms = (total.documents, total.terms) if total else (0, 0)
    slices, bundles = documents // SLICE_DOCUMENTS + 1, asked.select("item_row").distinct().count() // BUNDLE_ITEMS + 1

    owner = F.lit(OWNERS - 1)
    for k in reversed(range(OWNERS - 1)):
        owner = F.when(F.col("documents") <= OWNER_SHARES[k] * documents, k).otherwise(owner)
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("documents") + 1)))
    weighed = stored(asked.join(counts.where("term is not null"), "term").select("item_row", "item", "term", owner.alias("owner"), (weight * F.col("times")).alias("gain")), "term-weights")
    owned = [term_set(weighed.where(F.col("owner") == k)) for k in range(OWNERS)]
    held = stored(postings(texts, owned, documents, max(1, terms), slices), "postings")

    none = F.array().cast("array<bigint>")
    whole = weighed.groupBy("item_row", "item").agg(F.collect_list(F.struct("owner", "term", "gain")).alias("t"))
    travelling = whole.select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.pmod(F.xxhash64("item_row"), F.lit(bundles)).cast("int").alias("bundle"),
        "item_row", "item", F.col("t.owner").alias("owners"), F.col("t.term").alias("terms"), F.col("t.gain").alias("gains"),
        none.alias("docs"), none.alias("scores"), F.lit(1).cast("bigint").alias("bar"))
    for k in range(OWNERS):
        mine = held.where(F.size(f"terms_{k}") > 0).select(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "doc", "length",
            F.col(f"terms_{k}").alias("terms"), F.col(f"times_{k}").alias("times"))
        travelling = travelling.groupBy("slice", "bundle").cogroup(mine.groupBy("slice", "bundle")).applyInArrow(passed(k, limit), BUNDLE)

    best = travelling.select("item_row", "item", F.inline(F.arrays_zip("docs", "scores")))
    rank = F.row_number().over(Window.partitionBy("item_row").orderBy(F.desc("scores"), "docs"))
    return best.withColumn("rank", rank).where(F.col("rank") <= limit).select(
        F.col("item").alias(item_id), "rank", F.col("docs").alias(id), F.col("scores").alias("score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(spark.read.parquet(table_path(tables_dir, "benchmark")), read_documents(spark, tables_dir))
