"""How two tokenizers cut the same text: groups of tokens with common borders, and the links between them.

Both tokenizers' tokens spell the same bytes. The places where a token of each ends cut
them into groups, and two tokens are linked when their bytes overlap. The ends of the
tokenizer with fewer tokens are looked up among those of the other one: from where an end
should be, the search gallops outwards in doubling steps until it has passed it, and
halves the rest. Ends found on both sides slice the groups, and the places of two
successive ends give the range of tokens that the one between them overlaps.

Links are counted over the corpus by the documents that hold them. These counts are kept
as sorted arrays that workers map into memory; their size is bounded by the vocabularies.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm import arrays
from tickmove.llm.tables import read_documents, stored, text_chunks
from tickmove.llm.tokenizers import encoder, token_bytes
from tickmove.sources.workspace import fresh_dir

#: Links that a task counts before it hands its counts on.
FLUSH_LINKS = 1 << 20
#: Bytes of text encoded at a time; as lists of numbers, its tokens take many times as much.
ENCODE_BYTES = 1 << 19
#: Ids of the first tokenizer whose links are kept together.
SHARD_IDS = 1 << 11
#: A link is one number: the first tokenizer's id times this, plus the second one's.
LINK = 1 << 20
#: Tokens of both tokenizers that are aligned at a time.
BATCH_TOKENS = 1 << 18


def gallop(asked: np.ndarray, guess: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Place of the first of the sorted ``ends`` that isn't below each asked one, which exists; ``guess`` is where each search starts."""
    low, high = guess - 1, guess.copy()  # the place lies above low and not above high
    below = ends[guess] < asked
    step = 1
    todo = np.flatnonzero(below)
    while len(todo):
        low[todo] = high[todo]
        high[todo] = np.minimum(high[todo] + step, len(ends) - 1)
        todo, step = todo[ends[high[todo]] < asked[todo]], 2 * step
    step = 1
    todo = np.flatnonzero(~below & (low >= 0))
    todo = todo[ends[low[todo]] >= asked[todo]]
    while len(todo):
        high[todo] = low[todo]
        low[todo] = np.maximum(low[todo] - step, -1)
        todo, step = todo[(low[todo] >= 0) & (ends[low[todo]] >= asked[todo])], 2 * step
    todo = np.flatnonzero(high - low > 1)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        small = ends[middle] < asked[todo]
        low[todo], high[todo] = np.where(small, middle, low[todo]), np.where(small, high[todo], middle)
        todo = todo[high[todo] - low[todo] > 1]
    return high


@dataclass
class Side:
    """One tokenizer's tokens of several texts: ids, the byte where each ends, and how many there are before each text."""

    ids: np.ndarray
    ends: np.ndarray
    at: np.ndarray


@dataclass
class Aligned:
    """Links as places of tokens on both sides, with their text; and which tokens end a group."""

    a: np.ndarray
    b: np.ndarray
    text: np.ndarray
    closes_a: np.ndarray
    closes_b: np.ndarray


def align(a: Side, b: Side) -> Aligned:
    """Align the tokens of texts that both sides spell alike."""
    closes = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    a_is_short = np.diff(a.at) <= np.diff(b.at)
    found = []
    for short, long, texts, swapped in ((a, b, a_is_short, False), (b, a, ~a_is_short, True)):
        texts = np.flatnonzero(texts & (np.diff(a.at) > 0))
        counts, others = np.diff(short.at)[texts], np.diff(long.at)[texts]
        before = np.cumsum(counts) - counts
        nth = np.arange(counts.sum()) - np.repeat(before, counts)
        token = nth + np.repeat(short.at[texts], counts)
        asked = short.ends[token]
        last = gallop(asked, np.repeat(long.at[texts], counts) + nth * np.repeat(others, counts) // np.repeat(counts, counts), long.ends)
        common = long.ends[last] == asked
        # a token begins where the one before it ends: in the same token of the other side, or in the next if both end there
        first = np.concatenate([[0], last[:-1] + common[:-1]])[:len(last)]
        first[before] = long.at[texts]
        closes[swapped][token[common]] = True
        closes[not swapped][last[common]] = True
        overlaps = last - first + 1
        one = np.repeat(token, overlaps)
        other = np.arange(len(one)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
        found.append((other, one, np.repeat(np.repeat(texts, counts), overlaps)) if swapped else (one, other, np.repeat(np.repeat(texts, counts), overlaps)))
    return Aligned(*map(np.concatenate, zip(*found)), *closes)


@lru_cache(maxsize=2)
def _written(size_a: int, size_b: int) -> tuple[list[bytes], np.ndarray]:
    """Every id with every sign that can follow it, and the lengths of these."""
    out = [b"%d%s" % (i, sign) for size, signs in ((size_a, (b",", b"|")), (size_b, (b",", b";"))) for sign in signs for i in range(size)]
    return out, np.array(list(map(len, out)))


def group_digests(a: Side, b: Side, links: Aligned, size_a: int, size_b: int) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3`` in decimal ids; '' for a text without tokens."""
    group_a, group_b = np.cumsum(links.closes_a) - links.closes_a, np.cumsum(links.closes_b) - links.closes_b
    before_b = np.concatenate([[0], np.flatnonzero(links.closes_b) + 1])
    upto_a = np.flatnonzero(links.closes_a) + 1
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + before_b[group_a]] = a.ids + size_a * links.closes_a
    order[np.arange(len(b.ids)) + upto_a[group_b]] = b.ids + 2 * size_a + size_b * links.closes_b
    words, lengths = _written(size_a, size_b)
    text = memoryview(b"".join(map(words.__getitem__, order.tolist())))
    ends = np.concatenate([[0], np.cumsum(lengths[order])])[a.at + b.at]
    return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends.tolist(), ends[1:].tolist())]


def encoded(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """(doc, a, b): ids of a space and the text by the first tokenizer, and of the text by the second, which adds the space itself."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, spelled = encoder(first_file, True), encoder(second_file, True), (token_bytes(first_file), token_bytes(second_file))
        kind = pa.list_(pa.int32())
        for rows, texts in text_chunks(batches, "text", ENCODE_BYTES):
            spaced = [f" {t}" if t else "" for t in texts.to_pylist()]
            sides = first(spaced), second([t[1:] for t in spaced])
            alike = [all(b"".join(map(s.__getitem__, ids)) == whole for s, ids in zip(spelled, pair)) for *pair, whole in zip(*sides, map(str.encode, spaced))]
            yield pa.record_batch([rows.column(0), *[pa.array([ids if same else [] for ids, same in zip(side, alike)], kind) for side in sides]], ["doc", "a", "b"])

    return docs.mapInArrow(encode, f"doc {docs.schema['doc'].dataType.simpleString()}, a array<int>, b array<int>")


def aligned(batches: Iterator[pa.RecordBatch], sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Side, Side, Aligned]]:
    """Batches of encoded rows in slices of bounded size (one row at least), aligned. ``sizes`` are the bytes of each side's ids."""
    for batch in batches:
        tokens = np.cumsum(sum(batch.column(name).value_lengths().to_numpy().astype(np.int64) for name in "ab"))
        start = 0
        while start < len(tokens):
            held = tokens[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(tokens, held + BATCH_TOKENS, "right")))
            part, sides = batch.slice(start, end - start), []
            for name, size in zip("ab", sizes):
                column = part.column(name)
                ids = column.flatten().to_numpy().astype(np.int64)
                sides.append(Side(ids, np.cumsum(size[ids]), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(), dtype=np.int64)])))
            yield part, *sides, align(*sides)
            start = end


def _sizes(first_file: str, second_file: str) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array(list(map(len, token_bytes(file)))) for file in (first_file, second_file))


def link_counts(ids: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> dict[int, tuple[str, str]]:
    """How many documents hold each link, as files of links and of their counts by shard. A count is doubled, and one more if no link of the same first id has a higher one."""
    folder = fresh_dir(ids.sparkSession, "token-links")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> pa.RecordBatch:
            links, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(links), pa.array(n)], ["link", "n"])

        held, size = [], 0
        for _, a, b, links in aligned(batches, sizes):
            both, place = np.unique(a.ids[links.a] * LINK + b.ids[links.b], return_inverse=True)
            once = np.unique(links.text * len(both) + place)
            held.append(both[once % max(1, len(both))])
            size += len(once)
            if size > FLUSH_LINKS:
                yield summed()
                held, size = [], 0
        if size:
            yield summed()

    def write(table: pa.Table) -> pa.Table:
        links, n = table["link"].to_numpy(), table["n"].to_numpy()
        order = np.argsort(links)
        links, n = links[order], n[order]
        _, first, place = np.unique(links // LINK, return_index=True, return_inverse=True)
        best = n == np.maximum.reduceat(n, first)[place]
        return pa.table({"shard": [int(links[0] // LINK // SHARD_IDS)], "links": [arrays.save(folder, links)], "counts": [arrays.save(folder, 2 * n + best)]})

    counts = ids.select("a", "b").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
    shard = F.floor(F.col("link") / (LINK * SHARD_IDS))
    return {s: (links, n) for s, links, n in counts.groupBy(shard.alias("part")).applyInArrow(write, "shard bigint, links string, counts string").collect()}


def alignments(docs: DataFrame, first_file: str, second_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    n_best counts the links that no other link of the same first id exceeds in documents,
    count_sum adds up the documents of every link. Null and empty texts have no tokens, nor has a text
    that a tokenizer doesn't spell as it stands; their numbers are 0. Rows that repeat count
    each. Other columns are not read. The first tokenizer is byte-level, a ``.json`` file; the
    second a ``.model`` that puts a space before the text.
    """
    sizes = _sizes(first_file, second_file)
    ids = stored(encoded(docs.select(F.col(id).alias("doc"), F.col(text).alias("text")), first_file, second_file), "token-ids", "zstd")
    files = link_counts(ids, sizes)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, a, b, links in aligned(batches, sizes):
            both, place = np.unique(a.ids[links.a] * LINK + b.ids[links.b], return_inverse=True)
            counts, shards = np.zeros(len(both), np.int64), both // (LINK * SHARD_IDS)
            for shard in np.unique(shards):
                known, n = (arrays.load(path, "i8") for path in files[int(shard)])
                mine = slice(*np.searchsorted(shards, [shard, shard + 1]))
                counts[mine] = n[np.searchsorted(known, both[mine])]
            counts = counts[place]
            rows = len(part)

            def total(values: np.ndarray) -> np.ndarray:
                out = np.zeros(rows, np.int64)
                np.add.at(out, links.text, values)
                return out

            groups = np.concatenate([[0], np.cumsum(links.closes_a)])[a.at]
            yield pa.record_batch([
                part.column(0), pa.array(np.diff(a.at)), pa.array(np.diff(b.at)), pa.array(np.diff(groups)), pa.array(np.bincount(links.text, minlength=rows)),
                pa.array(total(counts & 1)), pa.array(total(counts >> 1)), pa.array(group_digests(a, b, links, *map(len, sizes)), pa.string()),
            ], names)

    names = ["doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kinds = [ids.schema["doc"].dataType.simpleString(), *["bigint"] * 6, "string"]
    return ids.mapInArrow(measure, ", ".join(map(" ".join, zip(names, kinds)))).withColumnRenamed("doc", id)


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document. The folder of their files defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignments(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
