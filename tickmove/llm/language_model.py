"""Log probabilities of texts under an interpolated modified Kneser-Ney trigram model of the corpus.

Training counts words, then runs of three words, with two passes over the text. Tasks
write the counts as sorted arrays of hashes, in shards of bounded size, to the shared
folder. Scoring workers map these files into memory and search them, so the model may be
larger than the memory of any one machine, and no part of it passes through the driver.
Counts are shuffled as compressed blocks, one for each task's share of a shard.

Words are lower-cased (A-Z) runs of anything but ASCII white space. Every text ends
with one end token, and its first token follows two start marks.

A shard holds all trigrams around the same middle words, so it can tell by itself after how
many different words each pair comes. The trigrams around a frequent middle word are spread
over many shards by their last word; what is known of its contexts is summed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm import arrays
from tickmove.llm.tables import held_out, read_documents, stored, text_chunks
from tickmove.llm.words import hash_words, mix
from tickmove.sources.workspace import fresh_dir

#: Hash that stands for the end of a text.
END = np.int64(0x7E4D0F7E4D0F)
#: Rank of the start mark.
START = 1
#: Tokens that a task counts before it hands its counts on.
FLUSH_TOKENS = 1 << 20
#: Training tokens for each shard of trigrams, and words for each shard of word data.
SHARD_TOKENS, SHARD_WORDS = 1 << 20, 1 << 20
#: A word that occurs more often has its trigrams spread over many shards.
FREQUENT = 1 << 18
#: Bytes of text scored at a time. Each time, most shards are searched once.
SCORE_BYTES = 4 << 20
#: Keys that share their first bits in a table, at most on average.
BUCKET = 16

#: What a task says about its shard: files of n-grams and contexts, and how many trigrams and pairs have a count of one to four.
ABOUT = pa.struct([("shard", pa.int64()), ("grams", pa.list_(pa.string())), ("contexts", pa.list_(pa.string())),
                   ("times", pa.list_(pa.list_(pa.int64())))])
ABOUT_SQL = "struct<shard: bigint, grams: array<string>, contexts: array<string>, times: array<array<bigint>>>"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, ends included, and the number of tokens before each text."""
    words, at = hash_words(texts)
    return np.insert(words.view(np.int64), at[1:], END), at + np.arange(len(at))


@dataclass
class Dictionary:
    """Training words by rank: their place in the order of hashes, counted from 2. 0 is any unknown word, 1 the start mark."""

    shards: list[tuple[int, int, str, str]] = field(default_factory=list)  # first hash, words, hashes' file, counts' file
    tokens: int = 0

    def __post_init__(self):
        self.shards.sort()
        self.before = np.concatenate([[0], np.cumsum([s[1] for s in self.shards], dtype=np.int64)])
        self.words = int(self.before[-1])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and training count of sorted distinct hashes; zeros for unknown words."""
        rank, count = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        edges = [*np.searchsorted(hashes, np.array([s[0] for s in self.shards[1:]], np.int64)), len(hashes)]
        start = 0
        for (_, _, keys, counts), before, end in zip(self.shards, self.before, edges):
            keys, counts, asked = arrays.load(keys, "i8"), arrays.load(counts, "i8"), hashes[start:end]
            at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            known = keys[at] == asked
            rank[start:end], count[start:end] = np.where(known, at + before + 2, 0), np.where(known, counts[at], 0)
            start = end
        return rank, count


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts (each one if not given)."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def packed(rows: np.ndarray) -> bytes:
    """Rows of whole numbers, the first one in rising order, in few bytes."""
    rows = np.ascontiguousarray(np.concatenate([np.diff(rows[:1], prepend=0), rows[1:]]), np.int64)
    return pa.compress(rows.view(np.uint8).reshape(*rows.shape, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def unpacked(block: bytes, shape: tuple[int, int]) -> np.ndarray:
    data = np.frombuffer(pa.decompress(block, 8 * shape[0] * shape[1], "zstd"), np.uint8)
    rows = np.ascontiguousarray(data.reshape(shape[0], 8, shape[1]).transpose(0, 2, 1)).view(np.int64)[:, :, 0]
    np.cumsum(rows[0], out=rows[0])
    return rows


def _blocks(part: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Each part's number, how many columns of ``rows`` belong to it, and these as a block."""
    order = np.argsort(part << 32 | rows[0])
    numbers, first = np.unique(part[order], return_index=True)
    for number, mine in zip(numbers.tolist(), np.split(order, first[1:]) if len(order) else []):
        yield number, len(mine), packed(rows[:, mine])


def _added_up(parts: list[np.ndarray], names: int) -> np.ndarray:
    """The parts' rows in one, columns with the same first ``names`` entries summed."""
    rows = np.concatenate(parts, axis=1)
    parts.clear()
    keys = hashed(*rows[:names])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return np.stack([*(row[order[first]] for row in rows[:names]), *(np.add.reduceat(row[order], first) for row in rows[names:])])


def _gathered(batches: Iterator[pa.RecordBatch], names: int, width: int) -> np.ndarray:
    """What ``_added_up`` makes of all blocks. Memory follows the distinct columns, however many tasks counted them."""
    parts, kept, size = [], 0, 0
    for batch in batches:
        for block, n in zip(batch["block"], batch["size"].to_pylist()):
            parts.append(unpacked(block.as_buffer(), (width, n)))
            size += n
            if size > 2 * kept + SHARD_TOKENS:
                parts = [_added_up(parts, names)]
                kept = size = parts[0].shape[1]
    return _added_up(parts, names)


def discounts(times: np.ndarray) -> np.ndarray:
    """What is taken from a count of 0, 1, 2, and 3 or more, given how many counts are 1, 2, 3 and 4."""
    one, two, three, four = map(float, times)
    if min(one, two, three) > 0:
        y = one / (one + 2 * two)
        found = np.array([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
        if (found[1:] > 0).all() and (found <= [0, 1, 2, 3]).all():
            return found
    return np.array([0, 0.5, 0.75, 0.75])  # too few counts to estimate them


def _flushed(docs: DataFrame, columns: str, keys_of, count) -> DataFrame:
    """Counts of what ``keys_of`` finds in the texts, made by ``count`` for some million tokens at a time, before any shuffle."""
    names = [column.split()[0] for column in columns.split(", ")]

    def flush(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, texts in text_chunks(batches, "text"):
            held.append(keys_of(texts))
            size += held[-1].shape[-1]
            if size > FLUSH_TOKENS:
                yield pa.record_batch(list(map(pa.array, count(np.concatenate(held, axis=-1)))), names)
                held, size = [], 0
        if held:
            yield pa.record_batch(list(map(pa.array, count(np.concatenate(held, axis=-1)))), names)

    return docs.select("text").mapInArrow(flush, columns)


def _dictionary(docs: DataFrame, folder: str) -> Dictionary:
    words = stored(_flushed(docs, "word bigint, n bigint", lambda texts: tokens_of(texts)[0], summed).groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    distinct, tokens = words.agg(F.count(F.lit(1)), F.sum("n")).first()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if len(table):
            keys, counts = table["word"].to_numpy(), table["n"].to_numpy()
            yield pa.RecordBatch.from_pylist([{"first": int(keys[0]), "words": len(keys), "keys": arrays.save(folder, keys), "counts": arrays.save(folder, counts)}])

    shards = (words.repartitionByRange(distinct // SHARD_WORDS + 1, "word").sortWithinPartitions("word")
              .mapInArrow(write, "first bigint, words bigint, keys string, counts string"))
    return Dictionary([tuple(s) for s in shards.collect()], tokens or 0)


def _with_rank(dictionary: Dictionary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(hashes, return_inverse=True)
    rank, count = dictionary.look_up(distinct)
    return rank[place], count[place]


def hashed(*ranks: np.ndarray) -> np.ndarray:
    """One hash for each sequence of ranks."""
    out = np.full(len(ranks[0]), len(ranks), np.uint64)
    for rank in ranks:
        out = mix(out + rank.astype(np.uint64))
    return out.view(np.int64)


def _save_table(folder: str, keys: np.ndarray, values: np.ndarray) -> list[str]:
    """Files of where each bucket of sorted keys starts, of the keys, of the number of each one's row of values, and of the distinct rows, which are few.

    A key's first bits are its bucket, and only the next 32 are kept. So a lookup takes an unknown
    key for a known one about once in 400 million times.
    """
    _, first, code = np.unique(hashed(*values.T), return_index=True, return_inverse=True)
    order = np.argsort(keys.view(np.uint64))
    keys, bits = keys.view(np.uint64)[order], max(1, (len(keys) // BUCKET).bit_length())
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    return [arrays.save(folder, x) for x in (np.append(starts, len(keys)).astype(np.uint32), _tail(keys, bits), code[order].astype(np.min_scalar_type(len(first))),
                                             values[first].astype(np.int64))]


def _tail(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


def _places(starts: np.ndarray, tails: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a table, and whether it is there."""
    bits = (len(starts) - 1).bit_length() - 1
    bucket, tail = (asked >> np.uint64(64 - bits)).astype(np.int64), _tail(asked, bits)
    low, size = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    end = size.copy()
    size -= low
    while (half := size >> 1).any():  # the last key that isn't above the asked one lies in the ``size`` keys from ``low``
        low += half * (tails[np.minimum(low + half, len(tails) - 1)] <= tail)
        size -= half
    return np.minimum(low, len(tails) - 1), (low < end) & (tails[np.minimum(low, len(tails) - 1)] == tail)


def _find(tables: dict[int, tuple[str, ...]], shard: np.ndarray, asked: np.ndarray, width: int) -> np.ndarray:
    """The row of values of each key in the table of its shard; zeros if it isn't there."""
    out = np.zeros((len(asked), width), np.int64)
    order = np.argsort(shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable")
    numbers, first = np.unique(shard[order], return_index=True)
    for number, mine in zip(numbers.tolist(), np.split(order, first[1:])):
        if number in tables:
            starts, tails, codes, rows = tables[number]
            rows = arrays.load(rows, "i8").reshape(-1, width)
            at, known = _places(arrays.load(starts, "u4"), arrays.load(tails, "u4"), asked[mine].view(np.uint64))
            out[mine[known]] = rows[arrays.load(codes, np.min_scalar_type(len(rows)).str)[at[known]]]
    return out


@dataclass(frozen=True)
class Shards:
    """Where n-grams lie: shards from 0 for those after usual words, as many again for those after frequent ones."""

    half: int
    frequent: int

    def trigrams(self, rank: np.ndarray, count: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token the two before it, start marks at the start of a text, and its shard."""
        middle, times = np.roll(rank, 1), np.roll(count, 1)
        middle[at[:-1]], times[at[:-1]] = START, self.frequent + 1
        first = np.roll(middle, 1)
        first[at[:-1]] = START
        return first, middle, np.where(times > self.frequent, self.half + hashed(middle, rank) % self.half, hashed(middle) % self.half)

    def of_context(self, shard: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Where the totals of a context lie: with its n-grams, unless these are spread."""
        return np.where(shard < self.half, shard, self.half + context % self.half)


def _kinds(counts: np.ndarray) -> np.ndarray:
    """How many counts are one, two, three and four."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _context_totals(first: np.ndarray, middle: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distinct contexts, each with the sum of its counts and how many of them are one, two, and three or more."""
    return _added_up([np.stack([middle, first, counts, counts == 1, counts == 2, counts >= 3])], 2)


def _context_keys(middle: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of contexts; one of a single word has 0 as its first."""
    return np.where(first > 0, hashed(first, middle), hashed(middle))


@dataclass
class TrigramModel:
    """Where the arrays of a trained model lie, and its totals."""

    dictionary: Dictionary
    shards: Shards
    grams: dict[int, tuple[str, ...]]  # by shard: how often each trigram occurs, and after how many different words each pair comes
    contexts: dict[int, tuple[str, ...]]  # by shard: what each pair and each word has after it
    span: int  # ranks for each file of ``followed``
    followed: dict[int, str]  # after how many different tokens each word comes
    times: np.ndarray  # how many pairs, then trigrams, have a count of one, two, three and four
    kinds: np.ndarray  # how many words follow one, two, three and four different tokens, and how many follow three or more
    distinct: int

    def __post_init__(self):
        self.cuts = [discounts(times) for times in self.times]
        self.low_cut = discounts(self.kinds[:4])

    def low(self, rank: np.ndarray) -> np.ndarray:
        """Probability of each word by the number of different tokens it follows, the rest spread over all words and one unknown."""
        even = 1 / (self.dictionary.words + 1)
        if not self.distinct:
            return np.full(len(rank), even)
        seen = np.zeros(len(rank), np.int64)
        for shard in np.unique(rank // self.span):
            mine = rank // self.span == shard
            seen[mine] = arrays.load(self.followed[shard], "i8")[rank[mine] % self.span]
        spread = self.low_cut[1:] @ [self.kinds[0], self.kinds[1], self.kinds[4]] / self.distinct
        return (seen - self.low_cut[np.minimum(seen, 3)]) / self.distinct + spread * even

    def log10(self, rank: np.ndarray, count: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probability of every token given the two before it."""
        first, middle, shard = self.shards.trigrams(rank, count, at)
        chance, shard = self.low(rank), np.tile(shard, 2)
        counts = _find(self.grams, shard, np.concatenate([hashed(middle, rank), hashed(first, middle, rank)]), 1).reshape(2, -1)
        contexts = np.concatenate([hashed(middle), hashed(first, middle)])
        totals = _find(self.contexts, self.shards.of_context(shard, contexts), contexts, 4).reshape(2, -1, 4)
        for cut, n, (total, *kinds) in zip(self.cuts, counts, totals.transpose(0, 2, 1)):
            chance = np.where(total > 0, (n - cut[np.minimum(n, 3)] + cut[1:] @ kinds * chance) / np.maximum(total, 1), chance)
        return np.log10(chance)


def train(docs: DataFrame, text: str = "text") -> TrigramModel:
    """Count the model from all texts of ``docs``; null counts as empty."""
    docs = docs.select(F.col(text).alias("text"))
    folder = fresh_dir(docs.sparkSession, "trigram-model")
    dictionary = _dictionary(docs, folder)
    half = dictionary.tokens // SHARD_TOKENS + 1
    shards = Shards(half, FREQUENT)

    def trigrams_of(texts: pa.Array) -> np.ndarray:
        hashes, at = tokens_of(texts)
        rank, count = _with_rank(dictionary, hashes)
        first, middle, shard = shards.trigrams(rank, count, at)
        return np.stack([shard, middle, first, rank])

    def count(found: np.ndarray) -> list[tuple]:
        _, first, n = np.unique(hashed(*found[1:]), return_index=True, return_counts=True)
        return list(zip(*_blocks(found[0, first], np.stack([*found[1:, first], n]))))

    def merge(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        middle, first, word, n = _gathered(batches, 3, 4)
        pairs, one, follows = np.unique(hashed(middle, word), return_index=True, return_counts=True)
        about = {"shard": shard, "times": [_kinds(follows).tolist(), _kinds(n).tolist()],
                 "grams": _save_table(folder, np.concatenate([pairs, hashed(first, middle, word)]), np.concatenate([follows, n])[:, None])}
        words, after = np.unique(word[one], return_counts=True)
        contexts = np.concatenate([_context_totals(np.zeros_like(one), middle[one], follows), _context_totals(first, middle, n)], axis=1)
        keys = _context_keys(*contexts[:2])
        blocks = [("words", *block) for block in _blocks(words // SHARD_WORDS, np.stack([words, after]))]
        if shard < half:
            about["contexts"] = _save_table(folder, keys, contexts[2:].T)
        else:
            blocks += [("contexts", *block) for block in _blocks(keys % half, contexts)]
        columns = [pa.array(column) for column in zip(*blocks)]
        yield pa.record_batch([*columns, pa.array([about] + [None] * (len(blocks) - 1), ABOUT)], ["kind", "part", "size", "block", "about"])

    # as many tasks as there is work for: blocks are too small to tell by their bytes
    counted = _flushed(docs, "shard bigint, size bigint, block binary", trigrams_of, count).repartition(half, "shard")
    merged = stored(counted.groupBy("shard").applyInArrow(merge, f"kind string, part bigint, size bigint, block binary, about {ABOUT_SQL}"), "trigram-counts")
    about = [r.about for r in merged.where("about is not null").select("about").collect()]

    def write_contexts(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = _gathered(batches, 2, 6)
        files = _save_table(folder, _context_keys(*contexts[:2]), contexts[2:].T)
        yield pa.RecordBatch.from_pylist([{"shard": key[0].as_py() + half, "files": files}])

    def write(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(SHARD_WORDS, np.int64)
        for batch in batches:
            for block, n in zip(batch["block"], batch["size"].to_pylist()):
                words, after = unpacked(block.as_buffer(), (2, n))
                dense[words % SHARD_WORDS] += after  # a block has each word once
        yield pa.RecordBatch.from_pylist([{"shard": key[0].as_py(), "file": arrays.save(folder, dense), "pairs": int(dense.sum()),
                                           "kinds": [*_kinds(dense).tolist(), int((dense >= 3).sum())]}])

    def blocks(kind: str) -> DataFrame:
        return merged.where(F.col("kind") == kind).select("part", "size", "block")

    spread = blocks("contexts").repartition(half, "part").groupBy("part").applyInArrow(write_contexts, "shard bigint, files array<string>").collect()
    dense = blocks("words").groupBy("part").applyInArrow(write, "shard bigint, file string, pairs bigint, kinds array<bigint>").collect()
    contexts = {a.shard: tuple(a.contexts) for a in about if a.contexts} | {s.shard: tuple(s.files) for s in spread}
    return TrigramModel(dictionary, shards, {a.shard: tuple(a.grams) for a in about}, contexts, SHARD_WORDS, {d.shard: d.file for d in dense},
                        np.sum([a.times for a in about] or [[[0] * 4] * 2], axis=0), np.sum([d.kinds for d in dense] or [[0] * 5], axis=0),
                        sum(d.pairs for d in dense))


def score(docs: DataFrame, model: TrigramModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, n_tokens, n_known, base_score, score.

    ``score`` is the log10 probability of the whole text, ``base_score`` the same under
    single-word counts with half a count added to each. Null counts as empty: just
    the end token. Words that training didn't see share one unknown word's chance.
    Other columns are not read.
    """
    words = model.dictionary

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text", SCORE_BYTES):
            hashes, at = tokens_of(texts)
            rank, count = _with_rank(words, hashes)
            base = np.log10((count + 0.5) / (words.tokens + 0.5 * (words.words + 1)))
            sums = [np.add.reduceat(x, at[:-1]) for x in ((count > 0).astype(np.int64), base, model.log10(rank, count, at))]
            yield pa.record_batch([rows.column(0), pa.array(np.diff(at)), *map(pa.array, sums)], ["doc", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc {kind}, n_tokens bigint, n_known bigint, base_score double, score double").withColumnRenamed("doc", id)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability, learned from four fifths of the documents."""
    docs = read_documents(spark, tables_dir)
    model = train(docs.where(~held_out(F.col("doc_id"), 1)))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.dictionary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
