"""Benchmark passages in training documents.

Every benchmark item is compared with windows of a document that are as long
as the item. A window can only be similar to an item if most of its word
shingles are the item's, so only such windows get a SimHash fingerprint. An
item is within the radius of a window if some block of their bits differs in
two bits at most; the exact similarity of the two then decides.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Fingerprints are 8 blocks of 8 bits. Two that differ in 23 bits or fewer have a block with at most 2 differing bits.
BLOCKS = BLOCK_BITS = 8
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1

#: Bytes of benchmark text that are indexed at once; larger benchmarks are searched for in several passes.
ITEM_BYTES = 4 * 2**20

_PUNCTUATION = string.punctuation.encode()


class Passage(NamedTuple):
    """A benchmark item and the window of a document that is most similar to it."""

    item_id: object
    first_word: int
    words: int
    similarity: float


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(None, _PUNCTUATION).split()


def _shingles(words: list[bytes], width: int) -> list[bytes]:
    return [b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]


def _sliding_fingerprints(shingles: list[bytes], width: int) -> np.ndarray:
    """The SimHash of every run of ``width`` shingles, each shingle weighing as often as it occurs."""
    hashes = np.array([xxhash.xxh64_intdigest(shingle) for shingle in shingles], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.concatenate([np.zeros((1, 64), dtype=np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])
    return np.packbits(2 * (ones[width:] - ones[:-width]) > width, axis=1)


def similarity(first: Counter, second: Counter) -> float:
    """Shared shingles by all shingles of either text, repeats counted."""
    return (first & second).total() / max(1, (first | second).total())


class PassageIndex:
    """Benchmark items by their shingles, and the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.word_ids: dict[bytes, int] = {}
        self.items = []
        self.with_shingle: dict[int, dict[tuple[int, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = _words(text)
            if not words:
                continue
            width = min(SHINGLE_WORDS, len(words))
            shingles = _shingles(words, width)
            print_ = _sliding_fingerprints(shingles, len(shingles))[0]
            ids = [self.word_ids.setdefault(word, len(self.word_ids)) for word in words]
            for at in range(len(shingles)):
                self.with_shingle[width][tuple(ids[at : at + width])].add(len(self.items))
            self.items.append((item_id, len(words), print_, Counter(shingles)))

    def _known_shingles(self, words: list[bytes]) -> dict[int, list[int]]:
        """For each item the places at which one of its shingles begins."""
        ids = np.fromiter(map(self.word_ids.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        places = defaultdict(list)
        for width, items in self.with_shingle.items():
            for at in np.flatnonzero(known[width:] - known[:-width] == width).tolist():
                for i in items.get(tuple(ids[at : at + width].tolist()), ()):
                    places[i].append(at)
        return places

    def passages(self, text: str | None) -> list[Passage]:
        """The items that ``text`` contains, each with its most similar window."""
        words = _words(text)
        found = (self._best_window(words, i, np.array(places)) for i, places in self._known_shingles(words).items())
        return [passage for passage in found if passage]

    def _best_window(self, words: list[bytes], i: int, places: np.ndarray) -> Passage | None:
        """The window most similar to item ``i``, whose shingles begin at ``places``; the first of equally similar ones."""
        item_id, size, item_print, item_shingles = self.items[i]
        width, window = min(SHINGLE_WORDS, size), min(size, len(words))
        length = window - width + 1
        # Similar texts share this many shingles at least, so a window that reaches it begins so far before one of them.
        need = int(np.ceil(SIMILARITY * item_shingles.total() - 1e-9))
        if need > min(len(places), length):
            return None
        dense = places[need - 1 :] - places[: len(places) - need + 1] < length
        last, first = places[need - 1 :][dense], places[: len(places) - need + 1][dense]
        best = None
        begin = 0
        for low, high in zip((last - length + 1).tolist(), first.tolist()):
            low, high = max(low, begin), min(high, len(words) - window)
            for at in range(low, high + 1):
                shingles = _shingles(words[at : at + window], width)
                if not _within_radius(_sliding_fingerprints(shingles, length)[0], item_print):
                    continue
                score = similarity(Counter(shingles), item_shingles)
                if score >= SIMILARITY and (best is None or score > best.similarity):
                    best = Passage(item_id, at, window, score)
                    if score == 1:
                        return best
            begin = max(begin, high + 1)
        return best


def _within_radius(first: np.ndarray, second: np.ndarray) -> bool:
    """Whether two fingerprints have a near block and differ in RADIUS bits at most."""
    differing = np.bitwise_count(first ^ second)
    return bool(differing.min() <= BLOCK_RADIUS and differing.sum() <= RADIUS)


def _indexes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[PassageIndex]:
    """Indexes over all items, of at most about ``ITEM_BYTES`` of text each."""
    size = benchmark.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    passes = size // ITEM_BYTES + 1
    for part in range(passes):
        items = benchmark.where(F.pmod(F.xxhash64(item_column, text_column), F.lit(passes)) == part)
        found = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).toArrow()
        yield PassageIndex(list(zip(found["item"].to_pylist(), found["text"].to_pylist())))


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Which benchmark items each document contains, in whole or nearly so.

    Returns one row per document and item found: ``doc_id``, ``item_id``,
    ``first_word`` and ``words`` (the most similar window, counted in words)
    and ``similarity``, which is at least 0.8 over shingles of five words.

    Words are compared without case and ASCII punctuation. An item of fewer than five words is one
    shingle; NULL and empty items and texts match nothing. Repeated documents
    and repeated items each give their own rows. Other columns are ignored.
    """
    item_type = benchmark.schema[item_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"item_id {item_type}, first_word int, words int, similarity double"
    found = None
    for index in _indexes(benchmark, item_column, item_text_column):
        passages = _passage_column(index, schema)
        part = rows.select("doc_id", F.explode(passages("text")).alias("passage")).select("doc_id", "passage.*")
        found = part if found is None else found.unionByName(part)
    return found


def _passage_column(index: PassageIndex, schema: str):
    @F.arrow_udf(f"array<struct<{schema.replace(' ', ': ').replace(',:', ',')}>>")
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([[passage._asdict() for passage in index.passages(text.as_py())] for text in texts])

    return passages


def clean_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` whose text contains no item of ``benchmark``, with all their columns."""
    for index in _indexes(benchmark, item_column, item_text_column):
        docs = docs.where(~_contains(index)(text_column))
    return docs


def _contains(index: PassageIndex):
    @F.arrow_udf("boolean")
    def contains(texts: pa.Array) -> pa.Array:
        return pa.array([bool(index.passages(text.as_py())) for text in texts], pa.bool_())

    return contains
