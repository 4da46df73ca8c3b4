"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are cut into two blocks more than the bits that may differ, so
two linked fingerprints agree in at least two whole blocks. Every pair of
blocks deals the distinct fingerprints into groups, and within a group a
binary trie is joined with itself: node pairs are followed down together,
their differing bits are added up, and a pair is left as soon as it exceeds
the allowed distance. A group returns a star of links for each set of linked
fingerprints, never all its pairs, and the stars are merged over the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.frames import stored
from churnscope.operators.components import connected_components

BITS = 64
HASH_SEED = 42

#: Shingles whose bits are counted at once, which bounds the memory that a very long text takes.
SHINGLE_BLOCK = 2**15

#: Rows, on average, of one task's share of the fingerprint groups.
BUCKET_ROWS = 2**15

#: Node pairs that the trie join follows down at once, which bounds its memory.
FRONTIER = 2**18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text``: each bit is the majority of that bit over the hashes of all shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Repeated shingles count each time. A text of fewer words is
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), SHINGLE_BLOCK):
        block = hashes[at : at + SHINGLE_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed number) of every row of ``docs``."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, fingerprint long")


def _block_masks(max_distance: int) -> list[int]:
    """One mask for each pair of the ``max_distance + 2`` blocks, as signed numbers."""
    edges = np.linspace(0, BITS, max_distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a[i]`` to ``b[i]`` lead to."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[a], labels[b])
        before = labels.copy()
        for side in (a, b):
            np.minimum.at(labels, labels[side], least)
            np.minimum.at(labels, side, least)
        labels = labels[labels]
        if np.array_equal(before, labels):
            return labels


def trie_links(groups: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Join the trie of each group with itself and return, per row, the first row it is linked to (or itself).

    Rows are sorted by group and fingerprint, and no row is repeated, so every
    trie node is a range of rows. ``below[bit]`` counts the rows with that bit
    set before each row; it gives the place at which a bit splits a range.
    """
    n = len(prints)
    labels = np.arange(n)
    bounds = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    large = np.flatnonzero(np.diff(bounds) > 1)
    lo, hi = bounds[large], bounds[large + 1]
    below = {}
    pending = [(BITS - 1, lo, hi, lo, hi, np.zeros(len(lo), dtype=np.int64))]
    while pending:
        bit, a_lo, a_hi, b_lo, b_hi, differ = pending.pop()
        if len(a_lo) > FRONTIER:
            half = len(a_lo) // 2
            parts = (a_lo, a_hi, b_lo, b_hi, differ)
            pending += [(bit, *(x[half:] for x in parts)), (bit, *(x[:half] for x in parts))]
            continue
        single = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        if single.any():
            a, b = a_lo[single], b_lo[single]
            near = (a != b) & (labels[a] != labels[b])
            a, b = a[near], b[near]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
            if near.any():
                labels = _local_labels(n, np.concatenate([a[near], np.arange(n)]), np.concatenate([b[near], labels]))
            a_lo, a_hi, b_lo, b_hi, differ = (x[~single] for x in (a_lo, a_hi, b_lo, b_hi, differ))
        if not len(a_lo) or bit < 0:
            continue
        if bit not in below:
            below[bit] = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1)).astype(np.int64)])
        ones = below[bit]
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        other = a_lo != b_lo  # a node joined with itself has one mixed pair of children, not two
        children = [
            np.concatenate(column)
            for column in zip(
                (a_lo, a_mid, b_lo, b_mid, differ),
                (a_mid, a_hi, b_mid, b_hi, differ),
                (a_lo, a_mid, b_mid, b_hi, differ + 1),
                (a_mid[other], a_hi[other], b_lo[other], b_mid[other], differ[other] + 1),
            )
        ]
        a_lo, a_hi, b_lo, b_hi, differ = children
        alive = (a_lo < a_hi) & (b_lo < b_hi) & (differ <= max_distance) & ~((a_lo == b_lo) & (a_hi - a_lo == 1))
        pending.append((bit - 1, *(x[alive] for x in children)))
    return labels


def _link_bucket(table: pa.Table, max_distance: int) -> pa.Table:
    """The links of the fingerprint groups in ``table``: from each linked fingerprint to one of its set."""
    prints = table["fingerprint"].to_numpy().view(np.uint64)
    blocks, keys = table["blocks"].to_numpy(), table["block_bits"].to_numpy()
    order = np.lexsort((prints, keys, blocks))
    prints, blocks, keys = prints[order], blocks[order], keys[order]
    group = np.cumsum(np.concatenate([[0], (blocks[1:] != blocks[:-1]) | (keys[1:] != keys[:-1])]))
    labels = trie_links(group, prints, max_distance)
    linked = labels != np.arange(len(labels))
    ends = [prints[linked].view(np.int64), prints[labels[linked]].view(np.int64)]
    return pa.table({"node": ends[0], "other": ends[1]})


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (``node``, ``other``) that connect all distinct fingerprints within ``max_distance`` bits of each other."""
    masks = _block_masks(max_distance)
    keyed = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))).alias("blocks", "block_bits"),
    )
    buckets = max(1, distinct.count() * len(masks) // BUCKET_ROWS)
    dealt = keyed.withColumn("bucket", F.pmod(F.xxhash64("blocks", "block_bits"), F.lit(buckets)))

    def link(table: pa.Table) -> pa.Table:
        return _link_bucket(table, max_distance)

    return dealt.groupBy("bucket").applyInArrow(link, "node long, other long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The near-duplicate component of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` that can
    be reached over fingerprints at most ``max_distance`` bits apart.

    NULL and empty texts have fingerprint zero and are linked like any other.
    A NULL id is no component's smallest id unless all its ids are NULL.
    Repeated rows are kept. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = stored(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    components = stored(placed.join(first, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_component(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest ``doc_id``.

    Rows that share an id are one document and stay or go together; rows
    without an id stay, since no row can be named as theirs.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    dropped = stored(found.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
