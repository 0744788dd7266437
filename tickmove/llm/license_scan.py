"""License statements in texts, by exact containment of templates in blocks of text.

Templates and texts are sets of word pairs. A block matches a template when it holds a
given share of the template's pairs. All blocks that do are found by a set-similarity
join: pairs are ordered by how often the corpus has them, the rarest first. A block that
misses few enough of a template's pairs must hold one of the first ones, so only these
prefixes are joined. Blocks that are too short, or whose first common pair comes too late
for enough others to follow, drop out before the sets themselves are compared.

Blocks overlap by half and are twice as long as the longest template, so every passage
of a template's length lies whole in one. A few short phrases are found as they stand, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm.tables import read_documents, stored, text_chunks
from tickmove.llm.words import hash_terms, ngrams

#: Percent of a template's word pairs that a block must hold.
CONTAINMENT = 90

#: Phrases that are labelled wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Names and opening words of common licenses, with their labels.
TEMPLATES = [
    ("apache-2.0", "Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "Mozilla Public License, v. 2.0"),
]


def pairs_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every term and of every two in a row, each with the number before each text."""
    terms, at = hash_terms(texts)
    return terms, at, *ngrams(terms, at, 2)


@dataclass
class Templates:
    """Templates as sorted ranks of their pairs, the corpus's rarest pair being 0."""

    labels: list[str]
    sets: list[np.ndarray]
    pairs: np.ndarray  # sorted hashes of all pairs
    ranks: np.ndarray  # rank of each
    percent: int

    def needed(self, i: int) -> int:
        return -(-len(self.sets[i]) * self.percent // 100)

    def prefix(self, i: int) -> np.ndarray:
        """The pairs of which every matching block holds one."""
        return self.sets[i][:len(self.sets[i]) - self.needed(i) + 1]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 for those of no template."""
        place = np.minimum(np.searchsorted(self.pairs, hashes), len(self.pairs) - 1)
        return np.where(self.pairs[place] == hashes, self.ranks[place], -1)


def ordered(texts: DataFrame, templates: list[tuple[str, str]], percent: int) -> Templates:
    """Order the pairs of ``templates`` by their number in ``texts``; only these counts reach the driver."""
    _, _, grams, at = pairs_of(pa.array([text for _, text in templates]))
    pairs = np.unique(grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_chunks(batches, "text"):
            found = pairs_of(part)[2]
            held, times = np.unique(found[np.isin(found, pairs)], return_counts=True)
            yield pa.record_batch([pa.array(held.view(np.int64)), pa.array(times)], ["pair", "n"])

    counts = dict(texts.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect())
    often = np.array([counts.get(int(p), 0) for p in pairs.view(np.int64)])
    ranks = np.empty(len(pairs), np.int64)
    ranks[np.lexsort((pairs, often))] = np.arange(len(pairs))
    sets = [np.sort(ranks[np.searchsorted(pairs, np.unique(grams[a:b]))]) for a, b in zip(at, at[1:])]
    return Templates([label for label, _ in templates], sets, pairs, ranks, percent)


def scanned(texts: DataFrame, templates: Templates, phrases: dict[str, str]) -> DataFrame:
    """Per text: its terms, the places of phrases, their labels, and the blocks that may hold a template."""
    words, ends = hash_terms(pa.array(list(phrases)))
    spelled = [(label, words[a:b]) for label, a, b in zip(phrases.values(), ends, ends[1:])]
    step = max(map(len, templates.sets))
    prefixes = np.unique(np.concatenate([templates.prefix(i) for i in range(len(templates.sets))]))
    shortest, universe = min(map(templates.needed, range(len(templates.sets)))), len(templates.pairs)
    block = pa.list_(pa.struct([("block", pa.int64()), ("pairs", pa.list_(pa.int64()))]))

    def blocks_of(grams: np.ndarray, before: np.ndarray) -> list[list[dict]]:
        out = [[] for _ in before[1:]]
        ranks = templates.look_up(grams)
        at = np.flatnonzero(ranks >= 0)
        text = np.searchsorted(before, at, "right") - 1
        number = (at - before[text]) // step
        # a pair lies in the block that starts with its stretch, and in the one before
        rows = np.concatenate([np.stack([text, number, ranks[at]], 1), np.stack([text, number - 1, ranks[at]], 1)[number > 0]])
        rows = np.unique(rows, axis=0)
        first = np.flatnonzero(np.any(np.diff(rows[:, :2], axis=0, prepend=-1), axis=1))
        for i, j in zip(first, [*first[1:], len(rows)]):
            held = rows[i:j, 2]
            if len(held) >= shortest and np.isin(held, prefixes).any():
                out[rows[i, 0]].append({"block": int(rows[i, 1]), "pairs": held.tolist()})
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_chunks(batches, "text"):
            terms, at, grams, before = pairs_of(part)
            places, labels = [], []
            for label, spelling in spelled:
                size = max(0, len(terms) - len(spelling) + 1)
                hits = np.flatnonzero(np.logical_and.reduce([terms[k:k + size] == word for k, word in enumerate(spelling)]))
                text = np.searchsorted(at, hits, "right") - 1
                inside = hits + len(spelling) <= at[text + 1]
                places.append(np.stack([text[inside], hits[inside] - at[text[inside]]], 1))
                labels.append(np.isin(np.arange(len(part)), text[inside]))
            text, place = np.concatenate(places).T
            first, last = np.full(len(part), np.iinfo(np.int64).max), np.full(len(part), -1)
            np.minimum.at(first, text, place)
            np.maximum.at(last, text, place)
            none = last < 0
            named = [[label for (label, _), held in zip(spelled, row) if held] for row in np.array(labels).T]
            yield pa.record_batch([
                rows.column(0), rows.column(1), pa.array(np.diff(at)), pa.array(np.bincount(text, minlength=len(part))), pa.array(first, mask=none),
                pa.array(last, mask=none), pa.array(named, pa.list_(pa.string())), pa.array(blocks_of(grams, before), block),
            ], ["row", "doc", "n_words", "n_base", "first_word", "last_word", "found", "blocks"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(scan, f"row bigint, doc {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                  "found array<string>, blocks array<struct<block: bigint, pairs: array<bigint>>>")


def matches(blocks: DataFrame, templates: Templates) -> DataFrame:
    """(row, block, label, share) for every block that holds enough of a template."""
    spark = blocks.sparkSession
    index = spark.createDataFrame([
        (int(pair), place, templates.labels[i], held.tolist(), templates.needed(i), i)
        for i, held in enumerate(templates.sets) for place, pair in enumerate(templates.prefix(i))
    ], "pair bigint, place int, label string, template array<bigint>, needed int, number int")
    first = blocks.select("row", "block", "pairs", F.posexplode("pairs").alias("at", "pair")).join(index, "pair")
    follow = F.least(F.size("template") - F.col("place"), F.size("pairs") - F.col("at"))
    # of a block's common pairs with a template, the first one tells how many there can be
    candidates = first.where(F.size("pairs") >= F.col("needed")).groupBy("row", "block", "number").agg(
        F.min_by(F.struct("pairs", "template", "needed", "label", follow.alias("most")), "at").alias("c")).select("row", "block", "c.*")
    common = F.size(F.array_intersect("pairs", "template"))
    return candidates.where("most >= needed").withColumn("common", common).where("common >= needed").select(
        "row", "block", "label", (F.col("common") / F.size("template")).alias("share"))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES, percent: int = CONTAINMENT,
         id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id``, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The first five tell of the phrases: how many places they have, and where the first and the
    last one start, counted in words. ``labels`` adds those of the templates, of two words or
    more each, that the text contains. Score is the greatest share of a template that a block
    holds, 1 for a phrase, and 0 for a text without labels. Null counts as empty. Rows that
    repeat have a row each; other columns are not read. The templates are parameters and
    stay on the driver; nothing else does.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("doc"), F.col(text).alias("text"))
    known = ordered(texts, templates, percent)
    found = stored(scanned(texts, known, phrases), "license-blocks")
    named = matches(found.select("row", F.inline("blocks")), known).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    joined = found.drop("blocks").join(named, "row", "left")
    both = F.array_distinct(F.concat("found", F.coalesce("more", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return joined.select(F.col("doc").alias(id), "n_words", "n_base", "first_word", "last_word",
                         F.array_join(F.array_sort("found"), ",").alias("base_labels"), F.array_join(F.array_sort(both), ",").alias("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license statements that it holds."""
    return scan(read_documents(spark, tables_dir))
