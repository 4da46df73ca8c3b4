"""Personal data in documents: e-mail and IP addresses, card and telephone numbers.

Patterns find what is written in full. A skip-chain conditional random field
adds what they miss: a number that touches another one, or a telephone number
without its country. Its nodes are the words with a digit or an @ sign.
Neighbouring words share a potential, and so do distant words of a document
that are equal but for signs and case, so an entity that is plain in one place
is recognised in the others. The field is trained on the patterns' own
findings, and loopy message passing gives each word's label.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: the kinds, and words that are no personal data.
OTHER = len(KINDS)
LABELS = OTHER + 1

#: Documents that the field is trained on at most: so many with likely findings and so many others ...
TRAINING_DOCUMENTS = 2_000
#: ... none longer than this, which bounds what the driver holds.
TRAINING_CHARACTERS = 32_768
LIKELY = r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]{14}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]"

STEPS = 300
STEP_SIZE = 0.1
PENALTY = 5e-4
#: Repeated words are rare, so unless the sample says otherwise, equal labels for them weigh this much (a factor of e**3).
AGREEMENT = 3.0
#: Rounds of message passing.
ROUNDS = 10

#: Digits that a card and a telephone number may have.
DIGITS = {KINDS.index("card"): (14, 19), KINDS.index("phone"): (10, 15)}

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive and anchored to the start of a number, so that long numbers are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NODE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_NOT_DIGITS = re.compile("[^0-9]+")

#: What the field adds without a pattern has so many digits at least, if it is a number.
FEWEST_DIGITS = 7
_CORE = re.compile(r"(?:\+?\(?)[^\W_](?:\S*[^\W_])?")

#: Characters of a word that its features are taken from; no address or number is longer.
LONGEST_WORD = 320
#: The word before a node is hashed into so many features, after those of the node's own form.
CONTEXTS = 64
_SHAPES = 27

_SPANS = "array<struct<start: long, end: long, kind: string, by_pattern: boolean>>"
_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())]
_LINKS = pa.list_(pa.list_(pa.int64()))
_WORD_FIELDS = [
    ("places", _LINKS), ("features", _LINKS), ("labels", pa.list_(pa.int64())), ("neighbours", _LINKS), ("mentions", _LINKS)
]
_WORDS = (
    "struct<places: array<array<long>>, features: array<array<long>>, labels: array<long>, "
    "neighbours: array<array<long>>, mentions: array<array<long>>>"
)


class Span(NamedTuple):
    """A finding: its kind, as a number, and where it begins and ends in the text."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that card numbers carry."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses, found from their @ signs, so that long words are read once."""
    last = 0
    while (at := text.find("@", last)) >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1)
        last = domain.end() if domain and start < at else at + 1
        if last > at + 1:
            yield Span(start, KINDS.index("email"), last)


def _in_byte(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns find in ``text``, and what they match but a check refuses, both by start."""
    found, refused = list(_emails(text)), []
    for match in _IP.finditer(text):
        good = all(map(_in_byte, match[0].split(".")))
        (found if good else refused).append(Span(match.start(), KINDS.index("ip"), match.end()))
    for kind, pattern in ((KINDS.index("card"), _CARD), (KINDS.index("phone"), _PHONE)):
        for match in pattern.finditer(text):
            least, most = DIGITS[kind]
            if match.end() - match.start() < least:
                continue
            digits = _NOT_DIGITS.sub("", match[0])
            good = least <= len(digits) <= most and (pattern is _PHONE or passes_luhn(digits))
            (found if good else refused).append(Span(match.start(), kind, match.end()))
    return sorted(found), sorted(refused)


@lru_cache(maxsize=2**16)
def _shape(word: str) -> tuple[str, tuple[int, ...]]:
    """What equal mentions of ``word`` have in common, and the features of its form."""
    digits = _NOT_DIGITS.sub("", word)
    core = digits if len(digits) >= 7 and "@" not in word else word.lower().strip(".,;:!?\"'()<>[]{}|*")
    parts = word.strip(".,;:!?()").split(".")
    features = [
        int(np.searchsorted([1, 2, 3, 4, 5, 7, 8, 10, 14, 20], len(digits), side="right")),
        11 + min(word.count("."), 4),
        16 + ("@" in word[1:-1]),
        18 + ("@" in word and "." in word.partition("@")[2]),
        20 + any(map(str.isalpha, word)),
    ]
    marks = ("+" in word, "(" in word, "-" in word, 14 <= len(digits) <= 19 and passes_luhn(digits))
    features += [22 + i for i, mark in enumerate(marks) if mark]
    if len(parts) == 4 and all(part.isdecimal() and len(part) <= 3 and int(part) <= 255 for part in parts):
        features.append(26)
    return core, tuple(features)


class Words(NamedTuple):
    """The nodes of a document: their places, features and labels (-1: unknown), and the pairs that share a potential."""

    places: list[tuple[int, int]]
    features: list[list[int]]
    labels: list[int]
    neighbours: list[tuple[int, int]]
    mentions: list[tuple[int, int]]


def document_words(text: str, found: list[Span], refused: list[Span]) -> Words:
    """The words of ``text`` that may be personal data.

    A word in a finding has its kind as label. A word that shares a refused
    match with others has no known label, as the check judged them together;
    nor has one that no pattern found but that equals a word in a finding.
    """
    places = [match.span() for match in _NODE.finditer(text)]
    starts, ends = [start for start, _ in places], [end for _, end in places]
    labels = [OTHER] * len(places)
    for spans, known in ((refused, False), (found, True)):
        for start, kind, end in spans:
            for i in range(bisect_right(ends, start), bisect_left(starts, end)):
                if known:
                    labels[i] = kind
                elif start < starts[i] or ends[i] < end:
                    labels[i] = -1
    features, neighbours, mentions = [], [], []
    latest: dict[str, int] = {}
    cores = []
    for i, (start, end) in enumerate(places):
        core, shape = _shape(text[start : min(end, start + LONGEST_WORD)])
        context = text[max(0, start - 32) : start].lower().split()[-1:]
        features.append([*shape, *(_SHAPES + zlib.crc32(word.encode()) % CONTEXTS for word in context)])
        if i and text[ends[i - 1] : start].isspace():
            neighbours.append((i - 1, i))
        if core in latest:
            mentions.append((latest[core], i))
        latest[core] = i
        cores.append(core)
    personal = {core for core, label in zip(cores, labels) if label not in (OTHER, -1)}
    labels = [-1 if label == OTHER and core in personal else label for core, label in zip(cores, labels)]
    return Words(places, features, labels, neighbours, mentions)


class Field(NamedTuple):
    """The weights of the random field: per feature and label, and per pair of labels of neighbours and of mentions."""

    features: np.ndarray
    neighbours: np.ndarray
    mentions: np.ndarray


def _pairs(links: list[tuple[int, int]]) -> np.ndarray:
    return np.array(links, dtype=np.int64).reshape(-1, 2)


def _unary(features: list[list[int]], weights: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(features), LABELS))
    np.add.at(scores, np.repeat(np.arange(len(features)), [*map(len, features)]), weights[list(chain(*features))])
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit(documents: list[Words]) -> Field:
    """The weights under which each known label is likeliest, given the word's features and the labels linked to it."""
    features, labels, neighbours, mentions = [], [], [], []
    for words in documents:
        neighbours += [(a + len(labels), b + len(labels)) for a, b in words.neighbours]
        mentions += [(a + len(labels), b + len(labels)) for a, b in words.mentions]
        features += words.features
        labels += words.labels
    known = np.array(labels) >= 0
    truth = np.eye(LABELS)[labels] * known[:, None]
    links = [pairs[known[pairs].all(axis=1)] for pairs in map(_pairs, (neighbours, mentions))]
    rows, columns = np.repeat(np.arange(len(features)), [*map(len, features)]), list(chain(*features))
    expected = [np.zeros((_SHAPES + CONTEXTS, LABELS)), np.zeros((LABELS, LABELS)), AGREEMENT * np.eye(LABELS)]
    weights = list(expected)
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        scores = _unary(features, weights[0])
        for (a, b), pair in zip((pairs.T for pairs in links), weights[1:]):
            np.add.at(scores, a, truth[b] @ pair.T)
            np.add.at(scores, b, truth[a] @ pair)
        missing = (truth - _softmax(scores)) * known[:, None]
        slopes = [np.zeros_like(weights[0])]
        np.add.at(slopes[0], columns, missing[rows])
        slopes += [missing[a].T @ truth[b] + truth[a].T @ missing[b] for a, b in (pairs.T for pairs in links)]
        slopes[2] = (slopes[2] + slopes[2].T) / 2  # mentions have no order
        for i, slope in enumerate(slopes):
            slope = slope / known.sum() - PENALTY * (weights[i] - expected[i])
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.999 * spread[i] + 0.001 * slope**2
            pace = np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8
            weights[i] = weights[i] + STEP_SIZE * mean[i] / (1 - 0.9**step) / pace
    return Field(*weights)


def beliefs(words: Words, field: Field) -> np.ndarray:
    """The probability of each label of each word, by loopy message passing; words in findings keep their kind."""
    own = _unary(words.features, field.features)
    labels = np.array(words.labels)
    fixed = np.flatnonzero((labels >= 0) & (labels != OTHER))
    own[fixed] = np.where(np.eye(LABELS)[labels[fixed]] == 1, 0, -1e6)
    links = _pairs(words.neighbours + words.mentions)
    of = np.repeat([0, 1], [len(words.neighbours), len(words.mentions)])
    pair = np.stack([field.neighbours, field.mentions])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    potentials = np.concatenate([pair[of], pair.transpose(0, 2, 1)[of]])
    messages = np.zeros((len(source), LABELS))
    total = own
    for _ in range(ROUNDS if len(links) else 0):
        sent = total[source] - np.roll(messages, len(links), axis=0)  # without what the target itself said
        messages = np.logaddexp.reduce(sent[:, :, None] + potentials, axis=1)
        messages -= messages.max(axis=1, keepdims=True)
        total = own.copy()
        np.add.at(total, target, messages)
    return _softmax(total)


def added_spans(text: str, words: Words, field: Field) -> list[Span]:
    """What the field finds beside the patterns; neighbouring parts of one number are one span."""
    labels = beliefs(words, field).argmax(axis=1).tolist()
    joined = {b for _, b in words.neighbours}
    spans: list[Span] = []
    previous = None
    for i, (start, end) in enumerate(words.places):
        kind = labels[i]
        if kind == OTHER or words.labels[i] not in (OTHER, -1):
            continue
        core = _CORE.search(text, start, end)
        if not core:
            continue
        span = Span(core.start(), kind, core.end())
        if previous == i - 1 and i in joined and spans[-1].kind == kind and kind in DIGITS:
            whole = text[spans[-1].start : span.end]
            if len(_NOT_DIGITS.sub("", whole)) <= DIGITS[kind][1]:
                span = Span(spans.pop().start, kind, span.end)
        spans.append(span)
        previous = i
    return [span for span in spans if span.kind not in DIGITS or _enough_digits(text, span)]


def _enough_digits(text: str, span: Span) -> bool:
    return len(_NOT_DIGITS.sub("", text[span.start : span.end])) >= FEWEST_DIGITS


def _training_words(docs: DataFrame, text_column: str) -> list[Words]:
    """The words of a bounded sample of documents, read on the workers."""

    @F.arrow_udf(_WORDS)
    def words(texts: pa.Array) -> pa.Array:
        found = (document_words(text.as_py(), *pattern_spans(text.as_py())) for text in texts)
        return pa.array([words._asdict() for words in found], pa.struct(_WORD_FIELDS))

    texts = docs.select(F.col(text_column).alias("text")).where(F.length("text") <= TRAINING_CHARACTERS)
    numbered = texts.where(F.col("text").rlike("[0-9@]")).withColumn("likely", F.col("text").rlike(LIKELY))
    order = F.xxhash64("text")
    parts = [numbered.where(F.col("likely") == likely).orderBy(order).limit(TRAINING_DOCUMENTS) for likely in (True, False)]
    sample = parts[0].unionByName(parts[1]).select(words("text").alias("words")).toArrow()["words"].to_pylist()
    return [Words(**row) for row in sample]


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data in each document.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``start`` and ``end`` (in code points, end exclusive), ``kind`` (``email``,
    ``ip``, ``card`` or ``phone``) and ``by_pattern`` (false for those that the
    random field adds), by start, then kind in that order.

    Per kind, findings of the patterns do not overlap, and the field adds only words that no
    pattern found. Where no document holds a finding, there is nothing to learn
    from and nothing is added. NULL and empty texts have no spans. Texts are
    searched whole. Repeated rows each give a row; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sample = _training_words(docs, text_column)
    labels = set(chain(*(words.labels for words in sample))) - {-1, OTHER}
    field = fit(sample) if labels else None

    def found_in(text: str) -> list[dict]:
        found, refused = pattern_spans(text)
        spans = [(span, True) for span in found]
        if field:
            words = document_words(text, found, refused)
            if words.places:
                spans += [(span, False) for span in added_spans(text, words, field)]
        return [
            {"start": span.start, "end": span.end, "kind": KINDS[span.kind], "by_pattern": plain}
            for span, plain in sorted(spans)
        ]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            spans = pa.array([found_in(text.as_py() or "") for text in part.column(1)], pa.list_(pa.struct(_SPAN_FIELDS)))
            yield pa.RecordBatch.from_arrays([part.column(0), spans], ["doc_id", "spans"])

    return rows.mapInArrow(batches, f"doc_id {id_type}, spans {_SPANS}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """One row per document for :func:`personal_data`.

    ``n_<kind>`` and ``base_sha256`` count and hash what the patterns found;
    ``spans`` lists all spans as ``kind:start:end``.
    """
    plain = F.filter("spans", lambda span: span["by_pattern"])
    kinds = F.transform(plain, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
