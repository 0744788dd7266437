"""Packing documents into training sequences, neighbours together, along a space-filling curve.

A document's hashed words, summed with random signs, give a point in a few dimensions,
near those of documents with similar words. Documents are range-sorted by the point's
place on a Hilbert curve and cut into sequences in that order, so a sequence mostly
holds related texts. Each task packs one stretch of the curve as a stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm.tables import read_documents, text_chunks
from tickmove.llm.tokenizers import encoder
from tickmove.llm.words import hash_words, sums

SEQUENCE_TOKENS = 1024
#: Follows every document.
END_ID = 0
#: Dimensions of the points, and bits of each coordinate.
DIMENSIONS, BITS = 4, 12


def points(texts: pa.Array) -> np.ndarray:
    """Coordinates of each text, DIMENSIONS a row, as integers of BITS bits."""
    words, at = hash_words(texts)
    count = np.maximum(np.diff(at), 1)
    signs = [(words >> np.uint64(d)).astype(np.int64) & 1 for d in range(DIMENSIONS)]
    mean = np.stack([2 * sums(s, at) / count - 1 for s in signs], axis=1)
    return np.minimum((np.tanh(3 * mean) + 1) * 2 ** (BITS - 1), 2**BITS - 1).astype(np.int64)


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve through a cube of 2**bits cells a side."""
    x, n = points.T.copy(), points.shape[1]
    for b in range(bits - 1, 0, -1):  # undo the turns of each level, coarse to fine
        low = (1 << b) - 1
        for i in range(n):
            high = x[i] >> b & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1 == 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def sequence_sizes(tokens: int, full: int) -> list[int]:
    """Sizes of the sequences for what is left at the end of a stretch: powers of two, so that none needs padding."""
    return [1 << b for b in range(full.bit_length(), -1, -1) if tokens >> b & 1]


class Packer:
    """Cuts a stream of documents into sequences."""

    def __init__(self, first_id: int, tokens: int):
        self.next_id, self.tokens = first_id, tokens
        self.held: list[tuple] = []
        self.room = tokens

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start:start + self.room]
            self.held.append((doc, start, part, len(ids)))
            start += len(part)
            self.room -= len(part)
            if not self.room:
                yield from self._lay([self.tokens])

    def finish(self) -> Iterator[tuple]:
        yield from self._lay(sequence_sizes(self.tokens - self.room, self.tokens))

    def _lay(self, sizes: list[int]) -> Iterator[tuple]:
        """Rows for the held pieces, cut again where a sequence ends."""
        pieces, self.held, self.room = self.held[::-1], [], self.tokens
        for size in sizes:
            offset = 0
            while offset < size:
                doc, start, ids, total = pieces.pop()
                now, later = ids[:size - offset], ids[size - offset:]
                yield doc, start, now.tobytes(), total, self.next_id, offset
                offset += len(now)
                if len(later):
                    pieces.append((doc, start + len(now), later, total))
            self.next_id += 1


def pack(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of sequences: ``id``, start, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids, four little-endian bytes each; a document's
    pieces together hold its tokens and END_ID once. Every sequence has ``tokens``
    tokens, except the last few of each task, which have smaller powers of two, so
    nothing is padded. Null counts as empty: a lone END_ID. Other columns are not read.
    """
    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            yield pa.record_batch([part.column(0), texts, pa.array(hilbert_key(points(texts), BITS))], ["doc", "text", "key"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, names = encoder(tokenizer_file), ["doc", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        packer, doc_type = Packer(TaskContext.get().partitionId() << 40, tokens), None

        def batch(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            kinds = [doc_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for part, texts in text_chunks(batches, "text"):
            doc_type = part.schema.field("doc").type
            found = [row for doc, ids in zip(part.column(0).to_pylist(), encode(texts.to_pylist()))
                     for row in packer.add(doc, np.array([*ids, END_ID], "<u4"))]
            if found:
                yield batch(found)
        if packer.held:
            yield batch(list(packer.finish()))

    placed = rows.mapInArrow(place, f"doc {kind.simpleString()}, text string, key bigint")
    along = placed.repartitionByRange("key", "doc").sortWithinPartitions("key", "doc", "text")
    out = f"doc {kind.simpleString()}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return along.select("doc", "text").mapInArrow(fill, out).withColumnRenamed("doc", id)


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed, each piece with its length and checksum in place of its ids. The folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(docs, file).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                                   F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_table(read_documents(spark, tables_dir))
