"""Personal data in texts: fixed formats, and further candidates chosen by boosted trees.

Emails, IP addresses, card and phone numbers that pass their checks are always found.
Generators with high recall propose more spans around digits, which may overlap:
numbers in groups, and long mixed strings such as keys and passwords. Boosted trees
judge each proposal by its format and context. They learn from weak labels (spans that
pass a check, or that are introduced as a credential) and never see what made the label.
The threshold is calibrated on candidates kept from training.

Features are read in steps, so candidates of the same pattern count together: the trees
learn from every candidate of all texts, and only the counts of patterns leave the workers.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmove.llm import boosting
from tickmove.llm.tables import read_documents, text_chunks

#: Share of the redactions that must be right among candidates kept from training.
PRECISION = 0.98

KINDS = ["email", "ip", "card", "phone"]
# A run is never entered in the middle nor given back in part, so each is read a few times at most, however long it is.
LOCAL_PART = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@)")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Stretches that hold every match of the last three patterns.
NUMERIC = re.compile(r"[0-9+][0-9\x20().+-]*")

#: Candidates: numbers in groups, and unbroken strings of letters and digits.
GROUPED = re.compile(r"[+(]?[0-9][0-9\x20().+-]{5,}[0-9]")
MIXED = re.compile(r"[A-Za-z0-9_/+-]{12,}")
_MIXED_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+-")
#: Words that introduce a credential, and the start of a common kind of access key.
CREDENTIAL = re.compile(r"(?i)(password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*[\"']?$")
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _around(text: str, start: int, signs: frozenset) -> tuple[int, int]:
    """The stretch of ``signs`` around a place."""
    end = start
    while start and text[start - 1] in signs:
        start -= 1
    while end < len(text) and text[end] in signs:
        end += 1
    return start, end


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses that don't overlap. What follows an address can't begin the next one's name."""
    end = 0
    for name in LOCAL_PART.finditer(text):
        if name.end() > end and (domain := DOMAIN.match(text, name.end())):
            yield max(name.start(), end), domain.end(), "email"
            end = domain.end()


def is_byte(digits: str) -> bool:
    """Whether a number of any length is 255 at most."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def checked_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers: leftmost matches of each kind that pass its check."""
    found = list(emails(text)) if "@" in text else []
    for zone in NUMERIC.finditer(text):
        start, end = zone.span()
        if end - start < 7:
            continue
        found += [(m.start(), m.end(), "ip") for m in IP.finditer(text, start, end) if all(map(is_byte, m[0].split(".")))]
        for m in CARD.finditer(text, start, end):
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text, start, end) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[Span]:
    """Proposed spans, in order; they may overlap each other and the checked ones."""
    found, past = set(), 0
    for zone in NUMERIC.finditer(text):
        if zone.end() - zone.start() >= 7:
            found.update((m.start(), m.end(), "number") for m in GROUPED.finditer(text, *zone.span()))
        if zone.start() >= past:
            start, past = _around(text, zone.start(), _MIXED_SIGNS)
            found.update((m.start(), m.end(), "secret") for m in MIXED.finditer(text, start, past) if re.search("[A-Za-z]", m[0]))
    return sorted(found)


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate, and the signs next to it."""
    start, end, kind = span
    part = text[start:end]
    size, digits = len(part), sum(map(str.isdigit, part))
    groups = re.findall("[0-9]+", part)
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    return [kind == "secret", size, digits, digits / size, sum(map(str.isupper, part)) / size, sum(map(str.islower, part)) / size,
            len(set(part)) / size, len(groups), max(map(len, groups), default=0), part.count(" "), part.count("."), part.count("-"),
            before in "=:\"'", before.isspace() or not before, after.isspace() or not after, sum(map(str.isdigit, text[max(0, start - 20):start]))]


#: Where the steps of each feature end; 15 at most, so that a pattern is one number.
STEPS = [np.array(ends, float) for ends in (
    [0], [8, 10, 12, 14, 16, 18, 20, 24, 28, 32, 40, 48, 64, 128], [0, 3, 6, 8, 9, 10, 11, 12, 13, 15, 16, 19, 24], [0, 0.1, 0.25, 0.4, 0.55, 0.7, 0.85, 0.99],
    [0, 0.25, 0.6], [0, 0.25, 0.5, 0.75], [0.25, 0.5, 0.75], [1, 2, 3, 4, 6], [1, 2, 3, 4, 6, 9, 13], [0, 1, 2, 3], [0, 1, 2, 3], [0, 1, 2, 3],
    [0], [0], [0], [0, 3, 8])]
_SHIFTS = np.arange(0, 64, 4, dtype=np.uint64)


def steps(x: np.ndarray) -> np.ndarray:
    """The step that each feature of each candidate is on."""
    return np.stack([np.searchsorted(ends, column) for ends, column in zip(STEPS, x.T)], axis=1)


class Covered:
    """Stretches of a text that are taken, kept in order and apart from each other."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts, self.ends = [], []
        for start, end, _ in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        place = bisect_right(self.ends, span[0])
        return place < len(self.starts) and self.starts[place] < span[1]

    def add(self, span: Span) -> None:
        """Take a stretch that meets no other."""
        place = bisect_right(self.ends, span[0])
        self.starts.insert(place, span[0])
        self.ends.insert(place, span[1])


def weak_label(text: str, span: Span, checked: Covered) -> bool:
    """Whether a check or an introducing word says that a candidate is personal or secret."""
    start, end, kind = span
    if kind == "secret":
        return bool(CREDENTIAL.search(text[max(0, start - 20):start]) or ACCESS_KEY.fullmatch(text[start:end]))
    return checked.meets(span)


@dataclass
class Redactor:
    """Finds all spans of a text: the checked ones, and candidates that the trees hold for likely enough."""

    trees: boosting.Trees | None
    threshold: float

    def spans(self, texts: list[str]) -> list[list[Span]]:
        out = [checked_spans(text) for text in texts]
        if self.trees is None:
            return out
        taken = list(map(Covered, out))
        open_ = [(i, c) for i, text in enumerate(texts) for c in candidates(text) if not taken[i].meets(c)]
        if open_:
            likely = self.trees.probability(steps(np.array([features(texts[i], c) for i, c in open_], float)))
            for p, (i, (start, end, kind)) in sorted(zip(likely, open_), key=lambda x: (-x[0], x[1])):
                if p >= self.threshold and not taken[i].meets((start, end, kind)):
                    taken[i].add((start, end, kind))
                    out[i].append((start, end, kind))
        order = [*KINDS, "number", "secret"]
        return [sorted(found, key=lambda s: (s[0], order.index(s[2]))) for found in out]

    def redact(self, text: str, spans: list[Span]) -> str:
        """The text with each span, overlapping ones taken together, replaced by its kind in brackets."""
        out, past = [], 0
        for start, end, kind in spans:
            if start >= past:
                out += [text[past:start], f"[{kind}]"]
            past = max(past, end)
        return "".join(out) + text[past:]


def patterns(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(pattern, kept, n, y): how many candidates of all texts have each pattern of steps, and how many of them a positive weak label.

    ``kept`` marks those of the fifth of the documents that is kept from training.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            found = [(kept, weak_label(t, c, checked), features(t, c)) for kept, t in zip(rows.column(0).to_pylist(), texts.to_pylist())
                     for proposed in [candidates(t)] if proposed for checked in [Covered(checked_spans(t))] for c in proposed]
            if found:
                kept, y, x = map(np.array, zip(*found))
                keys = np.stack([(steps(x).astype(np.uint64) << _SHIFTS).sum(axis=1, dtype=np.uint64).view(np.int64), kept.astype(np.int64)])
                (pattern, kept), place, n = np.unique(keys, axis=1, return_inverse=True, return_counts=True)
                yield pa.record_batch([*map(pa.array, (pattern, kept == 1, n, np.bincount(place.ravel(), y).astype(np.int64)))], ["pattern", "kept", "n", "y"])

    rows = docs.select((F.pmod(F.xxhash64(F.col(id)), F.lit(5)) == 0).alias("kept"), F.col(text).alias("text"))
    found = rows.mapInArrow(gather, "pattern bigint, kept boolean, n bigint, y bigint")
    return found.groupBy("pattern", "kept").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))


def learn(docs: DataFrame, id: str = "doc_id", text: str = "text") -> Redactor:
    """Train on the candidates of all documents.

    A fifth of the documents is kept from training, with all their candidates, to find the
    threshold. Without enough of both labels, only checked spans count.
    """
    seen = patterns(docs, id, text).toPandas().sort_values(["pattern", "kept"])
    x = (seen.pattern.to_numpy(np.int64).view(np.uint64)[:, None] >> _SHIFTS & np.uint64(15)).astype(np.int64)
    kept, n, y = seen.kept.to_numpy(bool), seen.n.to_numpy(np.int64), seen.y.to_numpy(np.int64)
    if min(y[kept].sum(), (n - y)[kept].sum(), y[~kept].sum(), (n - y)[~kept].sum()) < 1 or min(y.sum(), (n - y).sum()) < 5:
        return Redactor(None, 1.0)
    trees = boosting.fit(x[~kept], (y / n)[~kept], n[~kept])
    likely, place = np.unique(-trees.probability(x[kept]), return_inverse=True)
    right = np.cumsum(np.bincount(place, y[kept])) / np.cumsum(np.bincount(place, n[kept]))
    good = np.flatnonzero(right >= PRECISION)
    return Redactor(trees, max(0.5, -float(likely[good[-1]])) if len(good) else 1.0)


def find(docs: DataFrame, redactor: Redactor, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, spans) for every row; a span has start, end (exclusive, in code points) and kind. Null counts as empty."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            found = [[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in redactor.spans(texts.to_pylist())]
            yield pa.record_batch([rows.column(0), pa.array(found, span)], ["doc", "spans"])

    rows = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc {kind}, spans array<struct<start: bigint, end: bigint, kind: string>>").withColumnRenamed("doc", id)


def redacted(docs: DataFrame, redactor: Redactor, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null texts and other columns stay."""
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, text):
            at, plain = rows.schema.get_field_index(text), texts.to_pylist()
            new = [redactor.redact(t, s) if s else t for t, s in zip(plain, redactor.spans(plain))]
            new = pa.array(new, rows.schema.field(at).type, mask=rows.column(at).is_null().to_numpy(zero_copy_only=False))
            yield rows.set_column(at, rows.schema.field(at), new)

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the checked kinds, a digest of their spans, and all spans."""
    docs = read_documents(spark, tables_dir)
    found = find(docs, learn(docs))
    base = F.filter("spans", lambda s: s.kind.isin(KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))
