"""Byte-level BPE on padded numpy matrices: texts to ids, and ids back to bytes.

The distinct words of a batch of texts are laid out in matrices of similar length,
one word a row. In each round every row merges its leftmost pair of lowest rank; the
matrix then loses a column, and rows without a pair left leave it. Pairs are found
in a hash table held in two arrays.

A word of thousands of bytes would take as many rounds over as many columns, so it makes
the same merges in the same order from a heap: its time grows about as its length does.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm.tables import read_documents, text_chunks
from tickmove.llm.tokenizers import SPLIT_PATTERN

SPLIT = regex.compile(SPLIT_PATTERN)
#: Rank of pairs that don't merge, and filler behind a row's last id.
NONE = np.int32(2**31 - 1)
#: Cells of a matrix.
CELLS = 1 << 20
#: Words of more bytes are merged by a heap.
LONG_BYTES = 1 << 11
#: Words whose ids a worker remembers; longer ones than this many bytes are encoded each time.
MEMO_WORDS, MEMO_BYTES = 1 << 19, 64


class PairTable:
    """Rank of the token that two tokens make together, by open addressing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.mask = (1 << int(4 * len(rank) + 1).bit_length()) - 1
        self.keys, self.ranks = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, NONE, np.int32)
        keys, at = self._start(left, right)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            here = self.keys[at] == keys
            self.ranks[at[here]] = rank[here]
            keys, at, rank = keys[~here], (at[~here] + 1) & self.mask, rank[~here]

    def _start(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (spread >> np.uint64(40)).astype(np.int64) & self.mask

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, at = self._start(left.ravel(), right.ravel())
        out, open_ = np.full(len(keys), NONE, np.int32), np.arange(len(keys))
        while len(open_):
            found = self.keys[at]
            hit = found == keys
            out[open_[hit]] = self.ranks[at[hit]]
            rest = ~hit & (found >= 0)
            open_, keys, at = open_[rest], keys[rest], (at[rest] + 1) & self.mask
        return out.reshape(left.shape)


class ByteBPE:
    """A vocabulary of ranks: encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_ = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        order = sorted(ranks, key=ranks.get)
        self.at = np.zeros(max(ranks.values()) + 2, np.int64)
        self.at[np.array([ranks[t] for t in order]) + 1] = [len(t) for t in order]
        self.at = np.cumsum(self.at)
        self.text = np.frombuffer(b"".join(order), np.uint8)
        self.memo: dict[str, bytes] = {}

    def _merge(self, ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row numbers, ids) of the rows that are finished after each round, padded at the end."""
        rows = np.arange(len(ids))
        found = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if not found.shape[1]:
                yield rows, ids
                return
            best = found.argmin(axis=1)
            rank = found[np.arange(len(rows)), best]
            done = rank == NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, found, best, rank = rows[~done], ids[~done], found[~done], best[~done], rank[~done]
            row, column = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids[row, best] = rank
            ids = np.take_along_axis(ids, column + (column > best[:, None]), axis=1)
            column = column[:-1]
            found = np.take_along_axis(found, column + (column >= best[:, None]), axis=1)
            before, after = best > 0, best < found.shape[1]
            found[row[before], best[before] - 1] = self.pairs(ids[row[before], best[before] - 1], rank[before])
            found[row[after], best[after]] = self.pairs(rank[after], ids[row[after], best[after] + 1])

    def _long(self, word: bytes) -> bytes:
        """The ids of one long word. A token is known by its first byte's place, a pair by that of its left token."""
        size = len(word)
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        ranks = array("q", [self.ranks.get(word[i:i + 2], -1) for i in range(size)])
        ranks[-1] = -1
        heap = [rank << 40 | i for i, rank in enumerate(ranks) if rank >= 0]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), 1 << 40)
            if ranks[i] != rank:  # one of the two has merged with another since
                continue
            gone = after[i]
            end = after[i] = after[gone]
            ranks[gone] = -1
            if end < size:
                before[end] = i
            for left in (before[i], i) if i else (i,):
                right = after[left]
                ranks[left] = self.ranks.get(word[left:after[right]], -1) if right < size else -1
                if ranks[left] >= 0:
                    heappush(heap, ranks[left] << 40 | left)
        out, i = array("I"), 0
        while i < size:
            out.append(self.ranks[word[i:after[i]]])
            i = after[i]
        return np.array(out, "<u4").tobytes()

    def words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        out = [np.uint32(self.ranks[w]).tobytes() if w in self.ranks else self._long(w) if len(w) > LONG_BYTES else b"" for w in words]
        sizes = np.array([0 if ids else len(w) for w, ids in zip(words, out)], np.int64)
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        while len(order):
            # rows of at most twice the shortest length, and no more than fit
            width = np.searchsorted(sizes[order], 2 * sizes[order[0]], "right")
            fits = np.flatnonzero(sizes[order[:width]] * np.arange(1, width + 1) > CELLS)
            part = order[:max(1, fits[0])] if len(fits) else order[:width]
            order = order[len(part):]
            wide = int(sizes[part[-1]])
            raw = np.frombuffer(b"".join(words[i].ljust(wide, b"\0") for i in part), np.uint8).reshape(len(part), wide)
            ids = np.where(np.arange(wide) < sizes[part][:, None], self.bytes_[raw], NONE).astype(np.int32)
            for rows, done in self._merge(ids, sizes[part]):
                for row, size, line in zip(rows, (done != NONE).sum(axis=1), done):
                    out[part[row]] = line[:size].tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [SPLIT.findall(text) for text in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = list({word for words in cut for word in words if word not in self.memo})
        ids = dict(zip(new, self.words([word.encode() for word in new])))
        self.memo.update((word, found) for word, found in ids.items() if len(word) <= MEMO_BYTES)
        look_up = (self.memo | ids if any(len(w) > MEMO_BYTES for w in ids) else self.memo).__getitem__
        return [b"".join(map(look_up, words)) for words in cut]

    def decode(self, ids: bytes) -> bytes:
        ids = np.frombuffer(ids, "<u4").astype(np.int64)
        first, size = self.at[ids], self.at[ids + 1] - self.at[ids]
        ends = np.cumsum(size)
        return self.text[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)].tobytes()


@lru_cache(maxsize=1)
def load_ranks(rank_file: str) -> ByteBPE:
    """The vocabulary of a file with a base64 token and its rank on each line, loaded once for each worker process."""
    with open(rank_file, "rb") as f:
        return ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})


def _mapped(docs: DataFrame, source: str, result: str, convert) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in text_chunks(batches, "value"):
            yield pa.record_batch([rows.column(0), pa.array(convert(values.to_pylist()), pa.binary())], ["id", "value"])

    id = docs.columns[0]
    rows = docs.select(F.col(id).alias("id"), F.col(source).alias("value"))
    out = rows.mapInArrow(apply, f"id {rows.schema['id'].dataType.simpleString()}, value binary")
    return out.withColumnsRenamed({"value": result, "id": id})


def encode(docs: DataFrame, rank_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, ids): the ids of every text in order, four little-endian bytes each. Null counts as empty: no ids.

    Special strings are ordinary text. Rows stay as they are, repeated ones too. A long run
    without a break takes a worker some ten seconds, and about 50 MB, for each million letters.
    """
    return _mapped(docs.select(id, text), text, "ids", lambda texts: load_ranks(rank_file).encode(texts))


def decode(encoded: DataFrame, rank_file: str, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(``id``, text): the UTF-8 bytes that every list of ids stands for; none for null."""
    return _mapped(encoded.select(id, ids), ids, "text", lambda values: list(map(load_ranks(rank_file).decode, values)))


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text decoded from them. The folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode(read_documents(spark, tables_dir), file)
    both = encoded.select(F.struct("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                   F.sha2("ids", 256).alias("ids_sha256")).alias("row"), "ids")
    return decode(both, file, "row").select("row.*", F.sha2("text", 256).alias("decoded_sha256"))
