"""Documents whose sets of word n-grams are almost equal, by partitioning the universe of n-grams.

Two sets that link differ in at most H n-grams, H following from their sizes and
the threshold. Cut the universe into segments that can absorb more than H
differences in total: then at least one segment of the two sets agrees, exactly or
but for one n-gram. So each set is indexed by its subset in every segment, and in
some segments by that subset's one-deletion neighbours as well. How many segments
are of which kind is chosen per band of set sizes, by the cost of index rows
against that of chance agreements.

There are some more segments than that, so linked sets agree in several. Each set may then
leave out that many entries, the most common ones first, such as those of a passage found
everywhere: the rarest entry that two linked sets share stays in both. Sets that meet at
a rare entry are compared in pairs, first by size and by a sketch that can only
understate how much they differ. Those that meet at a common one, as large groups of near
copies do, have their sketches compared block against block.

What is left forms families, and all sets of a family are compared exactly. A large
family is compared block against block, in tasks of bounded size that return only the
links needed to connect it. Equal sets are joined before all this, so copies cost
nothing. The index is computed from the texts whenever it is read, never stored.
N-grams and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmove.llm.components import components
from tickmove.llm.filters import likely_in
from tickmove.llm.tables import read_documents, stored, text_chunks
from tickmove.llm.words import hash_words, mix, ngrams

#: Upper ends of size bands grow by this factor.
BAND_GROWTH = 1.5
#: Differences that segments can absorb beyond the needed ones: so many, and one for each so many
#: needed ones. It lets sets leave out empty segments, and entries that very many sets have.
SPARE, SPARE_SHARE = 2, 5
#: Index rows that one expected chance agreement is worth.
CANDIDATE_COST = 1
#: Sets that share an entry are compared in pairs up to this number.
FEW = 32
#: A sketch has two to this power counts, of a byte each.
SKETCH_BITS = 7
#: N-grams (and a flat charge for each set) that one side of a comparison holds.
BLOCK_NGRAMS, SET_CHARGE = 500_000, 250
#: Sets that one side of a comparison of sketches holds.
BLOCK_SKETCHES = 1000
#: Columns of the matrices that count common n-grams.
COLUMNS = 4096


def sets_of(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; of all its words together if there are fewer."""
    words, at = hash_words(texts)
    grams, ends = ngrams(words, at, n)
    out = [np.unique(grams[ends[i]:ends[i + 1]]) for i in range(len(texts))]
    for size in range(1, n):
        whole, first = ngrams(words, at, size)
        for i in np.flatnonzero(np.diff(at) == size):
            out[i] = whole[first[i]:first[i + 1]]
    return out


@lru_cache(maxsize=None)
def band(k: int) -> tuple[int, int]:
    """Smallest and largest set size of band ``k``."""
    low = 1 if k == 0 else band(k - 1)[1] + 1
    return low, int(low * BAND_GROWTH)


@lru_cache(maxsize=None)
def allocation(k: int, percent: int) -> tuple[int, int, int]:
    """Segments of band ``k`` that must agree exactly, segments that may differ in one n-gram, and how much more than
    the needed difference they absorb: a segment of the first kind absorbs one n-gram, one of the second two."""
    low, high = band(k)
    differences = (100 - percent) * high // percent
    if not differences:
        return 0, 0, 0
    plans = []
    for loose in range(differences // 2 + 2):
        spare = 0 if loose == 1 and differences == 1 else SPARE + differences // SPARE_SHARE
        strict = max(0, differences + 1 + spare - 2 * loose)
        share = low / (strict + 2 * loose)
        chance = strict * 0.5 ** share + loose * 0.5 ** (2 * share)
        plans.append((strict + loose * (2 * share + 2) + CANDIDATE_COST * chance, strict, loose, spare))
    return min(plans)[1:]


def index_entries(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Index entries of one set, and how many of them it can do without.

    Two sets that link agree in more segments than the second number tells, so they share
    an entry still when each leaves out that many of its own at most.
    """
    size, k = len(grams), 0
    while band(k)[1] < size:
        k += 1
    # smaller partners may lie in lower bands, whose segments both sides then use
    bands = [k]
    while bands[-1] and 100 * band(bands[-1] - 1)[1] >= percent * size:
        bands.append(bands[-1] - 1)
    values, out, slack = mix(grams), [], []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    for k in bands:
        strict, loose, spare = allocation(k, percent)
        shares = strict + 2 * loose
        if not shares:
            continue
        edges = np.concatenate([np.arange(strict), strict + 2 * np.arange(loose + 1)]).astype(np.float64)
        cuts = np.searchsorted(grams, (edges[1:-1] / shares * 2.0 ** 64).astype(np.uint64))
        cuts = np.concatenate([[0], cuts, [size]])
        tags = mix(np.arange(strict + loose, dtype=np.uint64) + np.uint64(k << 32))
        whole, held = sums[cuts[1:]] - sums[cuts[:-1]], np.diff(cuts)
        segment = np.repeat(np.arange(strict + loose), held)
        one_less = segment >= strict
        empty = np.concatenate([held[:strict] == 0, held[strict:] <= 1])
        out.append((whole + tags)[held > 0])
        out.append((whole[segment] - values + tags[segment])[one_less & (held[segment] > 1)])
        # empty segments agree with those of many unrelated sets, so they are left out where the others do
        missing = int(empty[:strict].sum() + 2 * empty[strict:].sum())
        if missing > spare:
            out.append(tags[empty])
        slack.append(max(0, spare - missing) // (2 if loose else 1))
    return (np.unique(mix(np.concatenate(out))), min(slack)) if out else (np.zeros(0, np.uint64), 0)


def sketch(grams: np.ndarray) -> np.ndarray:
    """How many n-grams fall in each part of the universe. Two sets differ in at least as many as their sketches do."""
    return np.minimum(np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS), 255).astype(np.uint8)


def _described(docs: DataFrame, n: int) -> DataFrame:
    """(doc, size, set, sketch) of every row; ``set`` is a hash of the whole set, null if it is empty."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            sets = sets_of(texts, n)
            yield pa.record_batch([rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                                   pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())], ["doc", "size", "set", "sketch"])

    return docs.mapInArrow(describe, "doc bigint, size bigint, set bigint, sketch binary")


def set_id(grams: np.ndarray) -> int:
    return int(mix(mix(grams).sum(keepdims=True)).view(np.int64)[0])


def _entries(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(set, slack, entry): the index, computed from the texts whenever it is read."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_chunks(batches, "text"):
            sets = [s for s in sets_of(part, n) if len(s)]
            found = [index_entries(s, percent) for s in sets]
            ends = np.concatenate([[0], np.cumsum([len(e) for e, _ in found])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *[e for e, _ in found]]).view(np.int64)
            yield pa.record_batch([pa.array(list(map(set_id, sets)), pa.int64()), pa.array([slack for _, slack in found], pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["set", "slack", "entries"])

    return texts.select("text").mapInArrow(index, "set bigint, slack bigint, entries array<bigint>").select("set", "slack", F.explode("entries").alias("entry"))


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first one it reaches over links."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, [first, first + COLUMNS])
        rows, place = np.unique(owner[i:j], return_inverse=True)
        part = np.zeros((len(rows), COLUMNS), np.float32)
        part[place, column[i:j] - first] = 1
        common[np.ix_(rows, rows)] += part @ part.T
    size = np.array([len(s) for s in sets], np.float32)
    return _reached(100 * common >= percent * (size[:, None] + size[None, :] - common))


def connect_sketches(sketches: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """As ``connect``, over all links that sizes and sketches leave room for."""
    apart = np.zeros((len(size), len(size)), np.int32)
    for part in sketches.T.astype(np.int32):
        apart += np.abs(part[:, None] - part[None, :])
    sizes = (size[:, None] + size[None, :]).astype(np.int32)
    return _reached(100 * (sizes - apart).astype(np.int64) >= percent * (sizes + apart).astype(np.int64))


def _reached(linked: np.ndarray) -> np.ndarray:
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(linked)).min(axis=1)
        least = np.minimum(label, least)[np.minimum(label, least)]
        if (least == label).all():
            return label
        label = least


def _dealt(families: DataFrame, weight: Column, most: int) -> DataFrame:
    """``families`` cut into blocks of ``most`` in weight, about, with a row for every two blocks (i, j) that a set takes part in."""
    blocks = families.groupBy("family").agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (families.join(blocks, "family").withColumn("block", block).withColumn("other", F.explode(others)).where("blocks = 1 or other <> block")
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("block", "other", "blocks"))


def _edges(ids: np.ndarray, first: np.ndarray) -> pa.Table:
    return pa.table({"a": ids, "b": ids[first]}).filter(pa.array(first != np.arange(len(ids))))


def _verified(families: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Exact links (a, b) between sets of a family, enough to connect all that can reach each other."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [s for _, part in text_chunks(table.to_batches(), "text") for s in sets_of(part, n)]
        return _edges(table["set"].to_numpy(), connect(sets, percent))

    dealt = _dealt(families, F.col("size") + SET_CHARGE, BLOCK_NGRAMS).select("doc", "set", "family", "i", "j")
    return dealt.join(texts, "doc").groupBy("family", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _sketched(families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that sketches leave room for between sets of a family, enough to connect all that can reach each other."""
    def compare(table: pa.Table) -> pa.Table:
        sketches = np.stack([np.frombuffer(x, np.uint8) for x in table["sketch"].to_pylist()])
        return _edges(table["set"].to_numpy(), connect_sketches(sketches, table["size"].to_numpy(), percent))

    return _dealt(families, F.lit(1), BLOCK_SKETCHES).groupBy("family", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches leave room for a link."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, two = (np.stack([np.frombuffer(x, np.uint8) for x in batch.column(f"sketch_{s}").to_pylist()]).astype(np.int64) for s in "ab")
                apart, sizes = np.abs(one - two).sum(axis=1), batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(100 * (sizes - apart) >= percent * (sizes + apart)))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return pairs.where(near).mapInArrow(judge, "a bigint, b bigint")


def _candidates(texts: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that connect all those that may link."""
    entries = _entries(texts, n, percent)
    shared = stored(entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("least"), F.max("set").alias("most"))
                    .where("least <> most").select("entry", "n"), "shared-entries")
    # linked sets share more entries than either can do without, so the rarest of these stays in both
    common_first = Window.partitionBy("set").orderBy(F.desc("n"), "entry")
    held = likely_in(entries, "entry", shared).join(shared, "entry").withColumn("nth", F.row_number().over(common_first))
    held = stored(held.where("nth > slack").select("set", "entry", "n"), "held-entries")
    few = held.where(F.col("n") <= FEW).groupBy("entry").agg(F.array_sort(F.collect_set("set")).alias("sets"))
    both = F.expr("flatten(transform(sets, (a, i) -> transform(slice(sets, i + 2, size(sets)), b -> struct(a, b))))")
    pairs = _possible(few.select(F.inline(both).alias("a", "b")).distinct(), sets, percent)
    kept = held.where(F.col("n") > FEW)
    first = kept.groupBy("entry").agg(F.min("set").alias("b"))
    together = components(kept.join(first, "entry").where("set <> b").select(F.col("set").alias("a"), "b").distinct(), "a", "b")
    families = together.select(F.col("node").alias("set"), F.col("component").alias("family")).join(sets.select("set", "size", "sketch"), "set")
    return pairs.unionByName(_sketched(families, percent))


def near_duplicates(docs: DataFrame, n: int = 3, percent: int = 90, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, n_shingles, component_id.

    Two documents link when ``percent`` of the union of their n-gram sets, or more, is
    common; component_id is the least id reachable over links, the document's own if
    it has none. A text of fewer than ``n`` words counts as one n-gram. Null, empty and
    blank texts have no n-grams and link to nothing. Rows that repeat an id keep a row
    each. A null id can't name a component: such a row has a null component_id. Other
    columns are ignored, so their names can't clash.
    """
    texts = docs.select(F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    described = stored(_described(texts, n), "ngram-sets")
    named = stored(described.where("doc is not null and set is not null").groupBy("set").agg(
        F.min("doc").alias("doc"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "distinct-sets")
    links = _candidates(likely_in(texts, "doc", named), named, n, percent)
    family = components(links, "a", "b").withColumnRenamed("node", "set").withColumnRenamed("component", "family")
    families = stored(family.join(named.drop("sketch"), "set"), "families")
    members = likely_in(texts, "doc", families).join(families.select("doc"), "doc", "left_semi")
    links = _verified(families, members.dropDuplicates(["doc"]), n, percent)
    groups = components(links, "a", "b")
    least = groups.join(named, groups.node == named.set).groupBy("component").agg(F.min("doc").alias("least"))
    reach = named.join(groups, named.set == groups.node, "left").join(least, "component", "left")
    reach = stored(reach.select("set", F.coalesce("least", "doc").alias("first")), "near-duplicate-groups")
    own = F.when(F.col("doc").isNotNull(), F.coalesce("first", "doc"))
    return described.select("doc", "size", "set").join(reach, "set", "left").select(
        F.col("doc").alias(id), F.col("size").alias("n_shingles"), own.alias("component_id"))


def without_near_duplicates(docs: DataFrame, n: int = 3, percent: int = 90, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that name their group, unchanged; rows without an id or without a group stay as well."""
    groups = near_duplicates(docs, n, percent, id, text)
    others = groups.where(F.col(id) != F.col("component_id")).select(F.col(id).alias("_other")).distinct()
    return docs.join(others, docs[id] == others["_other"], "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates(read_documents(spark, tables_dir))
