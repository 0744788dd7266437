"""Toxicity of texts, by a grammar of weighted finite-state transducers over clauses.

Which words and word beginnings insult is learned from labelled documents. A clause
with such a word, or with a threat, is read by a chain of transducers: one marks what
a negation denies, one what is reported speech, one whether someone is addressed, and
the last weighs what is left. So a clause counts as a whole, not as isolated words.
A logistic curve, fitted to the same labelled documents, turns the evidence of a text
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm.tables import bounded_sample, held_out, read_documents, stored, text_chunks
from tickmove.llm.words import hash_spans, mix, utf8, word_bounds
from tickmove.sources.tables import table_path

#: Labelled documents that the lexicon and the curve are fitted on, about this many at most.
FIT_DOCUMENTS = 20_000
#: Lengths in bytes of the word beginnings that are learned beside whole words.
STEMS = (4, 5, 6, 7)
#: How many words may look toxic by chance alone.
CHANCE = 1.0

#: What the grammar knows of a few languages (English, German, French, Spanish).
KNOWN = {
    "threat": "kill hurt destroy shoot stab strangle töten umbringen verprügeln tuer frapper matar golpear",
    "target": "you your yours yourself u du dich dir dein deine ihr euch tu toi ton ta vous votre tú tu te ti usted ustedes",
    "negation": "not no never neither nor nicht kein keine nie niemals pas jamais aucun nunca jamás tampoco",
    "report": "said says wrote writes called quoted sagte schrieb nannte écrit appelé dijo escribió llamó",
}
WORD, INSULT = "word", "insult"

_BETWEEN = np.zeros(256, bool)
_BETWEEN[[b for b in range(128) if not chr(b).isalnum()]] = True
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".!?;:\n")] = True


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, symbol) -> (next state, symbol, weight); a symbol without an arc passes unchanged. State 0 comes first."""

    arcs: dict

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer, symbols: set[str]) -> Transducer:
        """The two as one machine: ``other`` reads what this one writes, and weights multiply."""
        arcs, open_, seen = {}, [(0, 0)], {(0, 0)}
        while open_:
            a, b = state = open_.pop()
            for symbol in symbols:
                next_a, middle, first = self.step(a, symbol)
                next_b, out, second = other.step(b, middle)
                after = (next_a, next_b)
                arcs[state if any(state) else 0, symbol] = (after if after != (0, 0) else 0, out, first * second)
                if after not in seen:
                    seen.add(after)
                    open_.append(after)
        return Transducer(arcs)


def grammar() -> Transducer:
    """Negation, reported speech, address and weighing, composed."""
    symbols = {*KNOWN, WORD, INSULT}
    harm = [INSULT, "threat"]
    # a negation reaches over the next three words
    denies = Transducer({(s, "negation"): (1, WORD, 1.0) for s in range(4)} | {(s, w): ((s + 1) % 4, w, 1.0) for s in (1, 2, 3) for w in (WORD, "target")}
                        | {(s, h): (0, h, 0.5) for s in (1, 2, 3) for h in harm})
    reports = Transducer({(0, "report"): (1, WORD, 1.0)} | {(1, h): (1, h, 0.7) for h in harm})
    addresses = Transducer({(0, "target"): (1, WORD, 1.0)} | {(1, h): (1, h, 1.5) for h in harm} | {(0, "threat"): (0, "threat", 0.2)})
    weighs = Transducer({(0, s): (0, s, 0.0) for s in symbols - set(harm)})
    return denies.then(reports, symbols).then(addresses, symbols).then(weighs, symbols)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of hashes for each word (the word, then its beginnings), words before each text, and clause of each word."""
    data, at = utf8(texts)
    starts, ends, words = word_bounds(data, at, _BETWEEN)
    whole = hash_spans(data, starts, ends)
    stems = [mix(hash_spans(data, starts, np.minimum(ends, starts + k)) + np.uint64(k)) for k in STEMS]
    stems = [np.where(ends - starts > k, stem, whole) for k, stem in zip(STEMS, stems)]
    return np.stack([whole, *stems]), words, np.cumsum(_CLAUSE_END[data])[starts]


def _classes() -> dict[int, str]:
    return {int(_features(pa.array([word]))[0][0, 0]): name for name, words in KNOWN.items() for word in words.split()}


@dataclass
class ToxicityModel:
    """Sorted hashes of insulting words and beginnings with their weights, and the curve."""

    hashes: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text: one, the weight of its worst clause, and that of all clauses (as a logarithm)."""
        features, words, clause = _features(texts)
        weight = np.zeros(features.shape[1])
        if len(self.hashes):
            for row in features:
                at = np.minimum(np.searchsorted(self.hashes, row), len(self.hashes) - 1)
                weight = np.maximum(weight, np.where(self.hashes[at] == row, self.weights[at], 0))
        known, machine = _classes(), grammar()
        threats = np.array([h for h, name in known.items() if name == "threat"], np.uint64)
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        owner = np.searchsorted(words, np.arange(len(weight)), "right") - 1
        last = None
        for hit in np.flatnonzero((weight > 0) | np.isin(features[0], threats)):
            if (owner[hit], clause[hit]) == last:
                continue
            last = owner[hit], clause[hit]
            first = max(words[owner[hit]], np.searchsorted(clause, clause[hit]))
            end = min(words[owner[hit] + 1], np.searchsorted(clause, clause[hit], "right"))
            state, total = 0, 0.0
            for i in range(first, end):
                state, _, factor = machine.step(state, INSULT if weight[i] > 0 else known.get(int(features[0, i]), WORD))
                total += factor * (weight[i] or 1.0)
            out[owner[hit], 1] = max(out[owner[hit], 1], total)
            out[owner[hit], 2] += total
        out[:, 2] = np.log1p(out[:, 2])
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.curve, -30, 30)))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, held near zero so that clear-cut labels give finite ones."""
    curve = np.zeros(evidence.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
        slope = evidence.T @ (toxic - p) - 0.01 * curve
        bend = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.01 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def learn(labelled: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit a model to documents labelled 0 or 1. Rows without a label are left out; of many rows, about FIT_DOCUMENTS are used."""
    rows = bounded_sample(labelled.where(F.col(toxic).isNotNull()), FIT_DOCUMENTS, id)
    rows = stored(rows.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            features, words, _ = _features(texts)
            owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words))
            pairs = np.unique(np.stack([features.ravel(), np.tile(owner, len(features))], axis=1), axis=0)
            found, place, docs = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
            bad = np.bincount(place, part.column(1).to_numpy()[pairs[:, 1].astype(np.int64)], len(found)).astype(np.int64)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(bad), pa.array(docs)], ["feature", "bad", "docs"])

    counts = stored(rows.mapInArrow(count, "feature bigint, bad bigint, docs bigint").groupBy("feature")
                    .agg(F.sum("bad").alias("bad"), F.sum("docs").alias("docs")).where("docs > 1"), "word-labels")
    total, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([-3.0, 1.0, 0.0]))
    usual, share = F.lit(bad / total), F.col("bad") / F.col("docs")
    # how surprising the share of toxic documents is (Chernoff bound), against the number of words tried
    surprise = F.col("docs") * (share * F.log(share / usual) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0))
    chosen = counts.where("2 * bad > docs").where(surprise > float(np.log(counts.count() / CHANCE)))
    odds = F.log((F.col("bad") + 0.5) / (F.col("docs") - F.col("bad") + 0.5)) - F.log(usual / (1 - usual))
    lexicon = chosen.select("feature", odds.alias("weight")).toPandas()
    hashes = lexicon.feature.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = ToxicityModel(hashes[order], lexicon.weight.to_numpy(float)[order], np.zeros(3))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            yield pa.record_batch([part.column(1), *map(pa.array, model.evidence(texts).T)], ["toxic", "one", "worst", "all"])

    seen = rows.mapInArrow(gather, "toxic int, one double, worst double, all double").toPandas()
    model.curve = fit_curve(seen[["one", "worst", "all"]].to_numpy(), seen.toxic.to_numpy())
    return model


def score(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, score) for every row, 0 to 1. Null counts as empty, which has no evidence. Other columns are not read."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            yield pa.record_batch([rows.column(0), pa.array(model.score(texts))], ["doc", "score"])

    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(judge, f"doc {rows.schema['doc'].dataType.simpleString()}, score double").withColumnRenamed("doc", id)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below one half, unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, text):
            yield rows.filter(pa.array(model.score(texts) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def labelled_documents(docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents outside the held-out fifth that have a toxicity label, with it."""
    labels = docs.sparkSession.read.parquet(table_path(tables_dir, "labels")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").where(~held_out(F.col("doc_id"), 0)).join(labels, "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    docs = read_documents(spark, tables_dir)
    return score(docs, learn(labelled_documents(docs, tables_dir))).select(
        "doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
