"""Periodic runs: passages that repeat the same words over and over, as stuck generators and broken pages do.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, repeated at least four times over, and that no neighbouring word
continues. The words of many documents are compressed together into a
run-length grammar: blocks of one symbol and pairs of symbols get new symbols
in turn, so equal passages shrink to equal symbols. The grammar tells how far
two passages agree in a number of steps that grows with the logarithm of their
length. For every period a grid of places is tried that no run can slip
through, and the agreement to both sides gives the run's exact ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress as selected
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period so many times at least ...
MIN_EXPONENT = 4
#: ... and has so many words at least.
MIN_WORDS = 6

#: Words of several documents that are compressed together; a longer document is compressed alone and whole.
GROUP_WORDS = 2**18

_RUNS = "array<struct<start: long, length: long, period: long>>"


class Grammar(NamedTuple):
    """The symbols of all levels, level after level; the first level are the words themselves.

    ``parent`` is the place of the symbol on the next level that covers a
    symbol (-1 on the last level), ``first`` and ``last`` are the places on the
    level below that it covers itself, and ``in_block`` tells whether its parent
    is a block, whose symbols are all equal.
    """

    names: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    in_block: np.ndarray


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each different pair of numbers."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def _blocks(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of equal symbols begin, and their names.

    Neighbouring symbols that occur only once are one block too: no other
    passage can equal any of them, so nothing is lost, and the level shrinks.
    """
    once = np.bincount(names)[names] == 1
    first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) & ~(once[1:] & once[:-1])]))
    return first, _named(names[first], np.diff(first, append=len(names)))


def _pairs(names: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the pairs and single symbols begin, and their names.

    The symbols are dealt into two sides by a hash, another one each ``turn``,
    and neighbours from one side to the other are pairs, so equal passages are
    always paired alike.
    """
    side = ((names + (turn << 32)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & np.uint64(1)).astype(bool)
    paired = max(~side[:-1] & side[1:], side[:-1] & ~side[1:], key=np.count_nonzero)
    first = np.flatnonzero(np.concatenate([[True], ~paired]))
    partner = np.where(np.append(paired, False)[first], np.append(names, 0)[first + 1] + 1, 0)
    return first, _named(names[first], partner)


def compress(words: np.ndarray) -> Grammar:
    """The grammar of ``words`` (as numbers), up to the level on which no symbol occurs twice."""
    names = pd.factorize(words)[0]
    levels = [(names, np.full(len(words), -1), np.full(len(words), -1))]
    parents, in_block = [], []
    at = 0
    for turn in count():
        if names.max() + 1 == len(names):
            break
        blocks = turn % 2 == 0
        first, above = _blocks(names) if blocks else _pairs(names, turn)
        if len(first) == len(names):
            continue
        covered = np.diff(first, append=len(names))
        parents.append(np.repeat(np.arange(len(first)) + at + len(names), covered))
        in_block.append(np.full(len(names), blocks))
        levels.append((above, first + at, first + covered - 1 + at))
        at, names = at + len(names), above
    parents.append(np.full(len(names), -1))
    in_block.append(np.full(len(names), False))
    names, first, last = (np.concatenate(column).astype(np.int32) for column in zip(*levels))
    return Grammar(names, np.concatenate(parents).astype(np.int32), first, last, np.concatenate(in_block))


def agreement(grammar: Grammar, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``x`` on equal those from ``y`` on, going right (``step`` 1) or left (-1).

    The first and the last word must occur only once, and no ``x`` equal its ``y``.
    """
    names, parent, first, last, in_block = grammar
    edge, end = (first, last) if step == 1 else (last, first)
    began, stopped = x, np.empty_like(x)
    query = np.arange(len(x))
    while len(query):
        above_x, above_y = parent[x], parent[y]
        up = (above_x >= 0) & (above_y >= 0) & (edge[above_x] == x) & (edge[above_y] == y) & (names[above_x] == names[above_y])
        equal = names[x] == names[y]
        left_over = np.minimum(np.abs(end[above_x] - x), np.abs(end[above_y] - y))
        ahead = step * np.where(in_block[x], left_over + 1, 1)
        differ = ~equal & (first[x] < 0)
        stopped[query[differ]] = x[differ]
        x = np.where(up, above_x, np.where(equal, x + ahead, edge[x]))
        y = np.where(up, above_y, np.where(equal, y + ahead, edge[y]))
        query, x, y = query[~differ], x[~differ], y[~differ]
    return np.abs(stopped - began)


def _candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods that a run may have, for runs in documents of at most ``longest`` words, by ascending period.

    A run of period q has a stretch of at least 3q words whose partners q words
    on lie in it too, so a grid of every 3q-th word meets it, and the words to
    one side of that place agree for half the stretch. A few of them are
    compared; what differs there is no run.
    """
    n, stride = len(words), MIN_EXPONENT - 1
    low = 1
    while low <= longest // MIN_EXPONENT:
        high = min(2 * low, longest // MIN_EXPONENT + 1)
        periods = np.arange(low, high)
        counts = (n - 1 - periods) // (stride * periods) + 1
        q = np.repeat(periods, counts)
        at = (np.arange(len(q)) - np.repeat(np.cumsum(counts) - counts, counts)) * stride * q
        same = words[at] == words[at + q]
        at, q = at[same], q[same]
        right = left = np.full(len(at), True)
        half = stride * q // 2
        for shift in range(6):
            probe = half >> shift
            ahead, behind = np.minimum(at + probe, n - 1 - q), np.maximum(at - probe, 0)
            right = right & (words[ahead] == words[ahead + q])
            left = left & (words[behind] == words[behind + q])
            near = right | left
            at, q, half, right, left = (x[near] for x in (at, q, half, right, left))
        yield at, q
        low = high


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of every run in ``words``, for documents of at most ``longest`` words.

    The first and the last word and one between any two documents must occur
    only once. A place in a known run is passed over for multiples of that
    run's period, which would only find it again.
    """
    grammar = None
    found = np.empty((0, 3), dtype=np.int64)
    owner = np.full(len(words), -1)
    for at, q in _candidates(words, longest):
        if len(found):
            run = owner[at]
            new = (run < 0) | (run != owner[at + q]) | (q % found[run, 2] != 0)
            at, q = at[new], q[new]
        if not len(at):
            continue
        grammar = grammar or compress(words)
        right, left = agreement(grammar, at, at + q, 1), agreement(grammar, at, at + q, -1) - 1
        length = left + right + q
        whole = length >= np.maximum(MIN_WORDS, MIN_EXPONENT * q)
        new = np.unique(np.stack([at - left, length, q], axis=1)[whole], axis=0)
        inside = np.repeat(new[:, 0] - np.cumsum(new[:, 1]) + new[:, 1], new[:, 1]) + np.arange(new[:, 1].sum())
        owner[inside] = np.repeat(np.arange(len(new)) + len(found), new[:, 1])
        found = np.concatenate([found, new])
    # The same stretch found with several periods: the smallest is its own.
    found = found[np.lexsort(found.T[[2, 1, 0]])]
    repeated = np.concatenate([[False], (found[1:, :2] == found[:-1, :2]).all(axis=1)])[: len(found)]
    return found[~repeated]


def _joined(documents: list[np.ndarray], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all ``documents``, kept apart by words that occur only once, and where each begins."""
    fences = np.arange(len(documents) + 1)[:, None] + n_words
    words = np.concatenate([part for pair in zip(fences, documents) for part in pair] + [fences[-1]])
    return words, np.cumsum([1, *(len(document) + 1 for document in documents)])


def document_runs(documents: list[list[bytes]]) -> dict[int, np.ndarray]:
    """Start, length and period of the runs of each document that has any; only documents with candidates are compressed."""
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers = [np.fromiter(map(ids.__getitem__, words), np.int64, len(words)) for words in documents]
    longest = max(map(len, documents))
    words, starts = _joined(numbers, len(ids))
    places = np.unique(np.concatenate([np.empty(0, dtype=int), *(np.unique(at) for at, _ in _candidates(words, longest))]))
    suspects = np.unique(np.searchsorted(starts, places, side="right") - 1)
    suspects = suspects[suspects >= 0].tolist()
    if not suspects:
        return {}
    words, starts = _joined([numbers[i] for i in suspects], len(ids))
    runs = find_runs(words, max(len(documents[i]) for i in suspects))
    of = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[of]
    edges = np.flatnonzero(np.diff(of)) + 1
    return {suspects[of[part[0]]]: runs[part] for part in np.split(np.arange(len(of)), edges) if len(part)}


def without_repetitions(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that some run contains after its first period."""
    kept = np.full(len(words), True)
    for start, length, period in runs.tolist():
        kept[start + period : start + length] = False
    return list(selected(words, kept.tolist()))


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(ids: pa.Array, documents: list[list[bytes]]) -> pa.RecordBatch:
        found = document_runs(documents)
        sizes = [len(found.get(i, ())) for i in range(len(documents))]
        runs = np.concatenate([np.empty((0, 3), dtype=np.int64), *found.values()])
        fields = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
        collapsed = [without_repetitions(words, found[i]) if i in found else words for i, words in enumerate(documents)]
        columns = [
            ids,
            pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), fields),
            pa.array([b" ".join(words).decode() for words in collapsed], pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    for batch in batches:
        documents, size, at = [], 0, 0
        for i, text in enumerate(batch.column(1)):
            words = (text.as_py() or "").encode().split()
            if documents and size + len(words) > GROUP_WORDS:
                yield result(batch.column(0)[at:i], documents)
                documents, size, at = [], 0, i
            documents.append(words)
            size += len(words)
        if documents:
            yield result(batch.column(0)[at:], documents)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of each document, and its text without the repetitions.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (``start`` and
    ``length`` in words, the smallest ``period``; by start, then length) and
    ``collapsed``: the words, joined by one blank, of which each run keeps its
    first period only.

    Words are separated by ASCII white space and compared as they are. NULL and
    empty texts have no runs and an empty ``collapsed``. Texts are read whole,
    however long. Repeated rows each give a row; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_run_batches, f"doc_id {id_type}, runs {_RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document for :func:`periodic_runs`: the longest run, and hashes of all runs and of the collapsed text.

    The longest run is the first of its length, then the one of smaller period;
    its columns are NULL for a document without runs.
    """
    longest = F.array_min(
        F.transform("runs", lambda run: F.struct((-run["length"]).alias("size"), run["start"].alias("start"), run["period"].alias("period")))
    )
    lines = F.transform(
        F.array_sort(F.transform("runs", lambda run: F.struct(run["start"], run["period"], run["length"]))),
        lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")),
    )
    rows = found.withColumn("longest", longest)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(F.expr("-longest.size * 1000 div longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
