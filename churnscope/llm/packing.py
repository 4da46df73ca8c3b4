"""Training sequences of a fixed length, packed from whole documents with as little padding as possible.

Documents are tokenized once; only those longer than a sequence are cut. The
pieces are then packed by a grouping genetic algorithm. Its islands are
groups of Spark rows: the pieces are dealt into blocks, every block is evolved
on several islands, and after each epoch the best packing of an island
migrates to the next one. A block is finished when it needs no more sequences
than its tokens fill.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.frames import stored

#: Splits a text as the byte-level vocabularies do before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space, as SPLIT_PATTERN means it, in runs that are too long for the pattern's search to step back through.
LONG_BLANK = 100_000
_LONG_BLANKS = re.compile(
    rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_BLANK},}}"
)

#: The special token of the byte-level vocabularies; its id is the one after their last rank.
END_OF_TEXT = "<|endoftext|>"

#: Id that ends every document.
SEPARATOR = 0
ID_BYTES = 4

#: Pieces packed together, islands that evolve each block, and rounds of migration at most.
BLOCK_PIECES = 8192
ISLANDS = 2
EPOCHS = 3
POPULATION = 4
GENERATIONS = 6

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _text_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of ``text``, with those of END_OF_TEXT where it occurs; it is cut out first, as no word reaches across it."""
    ids = []
    for i, part in enumerate(text.split(END_OF_TEXT)):
        if i:
            ids.append(encoding.n_vocab)
        ids += _part_ids(part, encoding)
    return ids


def _part_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of ordinary text. Very long runs of white space are split off by hand, where the pattern would split them.

    The pattern leaves the last white-space character of a run to the word after it.
    """
    if len(text) < LONG_BLANK:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def token_ids(text: str | None, vocabulary: bytes) -> bytes:
    """The ids of ``text`` and the separator, each as a little-endian unsigned 32-bit number."""
    return np.array([*_text_ids(text or "", _encoding(vocabulary)), SEPARATOR], dtype="<u4").tobytes()


def _piece_batches(batches: Iterator[pa.RecordBatch], vocabulary: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = token_ids(text.as_py(), vocabulary)
            n = len(ids) // ID_BYTES
            start, end = 0, (n - 1) % capacity + 1  # the first piece takes what full pieces leave over
            piece = 0
            while start < n:
                rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start * ID_BYTES : end * ID_BYTES])))
                piece, start, end = piece + 1, end, end + capacity
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(
    docs: DataFrame, vocabulary: bytes, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and the CRC-32 of its ids.

    ``vocabulary`` is the content of a rank file (base64 token and rank per line).
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_piece_batches, vocabulary=vocabulary, capacity=capacity), _PIECES)


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], room: list[int], capacity: int) -> None:
    """Add each of ``items``, longest first, to the bin that it fills most; open a bin when none has room.

    ``room[i]`` is what ``bins[i]`` still takes. Bins are found by their room:
    ``rooms`` has a bit set for every amount that some bin has left.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i, left in enumerate(room):
        by_room[left].append(i)
        rooms |= 1 << left
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            i = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            left, i = capacity, len(bins)
            bins.append([])
            room.append(capacity)
        bins[i].append(item)
        room[i] = left = left - length
        by_room[left].append(i)
        rooms |= 1 << left


def _packed(lengths: list[int], bins: list[list[int]], items: list[int], capacity: int) -> list[list[int]]:
    bins = [list(members) for members in bins]
    best_fit(lengths, items, bins, [capacity - sum(lengths[i] for i in members) for members in bins], capacity)
    return bins


def crossover(lengths: list[int], first: list[list[int]], second: list[list[int]], capacity: int, rng) -> list[list[int]]:
    """A child of two packings: a random part of the well-filled bins of ``second``, injected whole into ``first``.

    Bins of ``first`` that share an item with an injected bin go, and their
    other items are placed again by best fit.
    """
    fill = [sum(lengths[i] for i in members) for members in second]
    full = np.flatnonzero(fill >= np.median(fill))
    injected = [second[i] for i in rng.permutation(full)[: max(1, len(full) // 2)].tolist()]
    taken = {item for members in injected for item in members}
    kept, displaced = list(injected), []
    for members in first:
        if taken.isdisjoint(members):
            kept.append(members)
        else:
            displaced += [item for item in members if item not in taken]
    return _packed(lengths, kept, displaced, capacity)


def evolve(lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """The best packing found for pieces of these ``lengths``, starting from ``elites`` and new random packings.

    A packing is better if it has fewer bins, or as many but more unevenly
    filled ones, which leaves more room in one place.
    """
    rng = np.random.default_rng(seed)
    fewest = -(-sum(lengths) // capacity)
    everything = list(range(len(lengths)))

    def cost(bins):
        return len(bins), -sum(sum(lengths[i] for i in members) ** 2 for members in bins)

    population = elites or [_packed(lengths, [], everything, capacity)]
    population.sort(key=cost)
    if len(population[0]) <= fewest:
        return population[0]
    while len(population) < POPULATION:
        mixed = rng.permutation(everything).tolist()
        early = len(mixed) // 4
        population.append(_packed(lengths, _packed(lengths, [], mixed[:early], capacity), mixed[early:], capacity))
    for _ in range(GENERATIONS):
        population.sort(key=cost)
        if len(population[0]) <= fewest:
            break
        one, two = rng.choice(len(population) - 1, 2, replace=False).tolist()
        population[-1] = crossover(lengths, population[one], population[two], capacity, rng)
    return min(population, key=cost)


def _evolve_island(rows: pa.Table, capacity: int) -> pa.Table:
    """Pack the pieces of one island; ``bin`` of each ``parent`` is an elite packing to start from (NULL: none)."""
    rows = rows.sort_by([("parent", "ascending"), ("item", "ascending")])
    parents = rows["parent"].to_numpy()
    n = int(np.searchsorted(parents, parents[0], side="right"))
    own = rows.slice(0, n)
    elites = []
    if own["bin"].null_count == 0:
        for at in range(0, len(rows), n):
            bins: dict[int, list[int]] = {}
            for item, i in enumerate(rows["bin"].slice(at, n).to_pylist()):
                bins.setdefault(i, []).append(item)
            elites.append(list(bins.values()))
    lengths = own["length"].to_pylist()
    block, island = own["block"][0].as_py(), own["island"][0].as_py()
    packing = evolve(lengths, elites, capacity, seed=block * ISLANDS + island)
    place, offset = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    for i, members in enumerate(packing):
        at = 0
        for item in members:
            place[item], offset[item] = i, at
            at += lengths[item]
    own = own.select(["block", "island", "item", "length"])
    for name, column in (("bin", place), ("offset", offset), ("bins", np.full(n, len(packing)))):
        own = own.append_column(name, pa.array(column, pa.int64()))
    return own


def packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a ``length`` of at most ``capacity``) with the ``sequence_id`` and ``offset`` of each."""
    pieces = stored(pieces.withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    blocks = pieces.count() // BLOCK_PIECES + 1
    islands = pieces.select(
        F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"),
        F.explode(F.array(*(F.lit(i).cast("long") for i in range(ISLANDS)))).alias("island"),
        F.lit(0).alias("parent"),
        "item",
        "length",
        F.lit(None).cast("long").alias("bin"),
    )

    def evolved(table: pa.Table) -> pa.Table:
        return _evolve_island(table, capacity)

    packing = "block long, island long, item long, length long, bin long, offset long, bins long"
    finished = None
    for epoch in range(EPOCHS):
        grown = stored(islands.groupBy("block", "island").applyInArrow(evolved, packing), "islands")
        best = grown.groupBy("block").agg(
            F.min(F.struct("bins", "island")).alias("best"),
            F.ceil(F.sum("length") / ISLANDS / capacity).alias("fewest"),
        )
        best = stored(best.select("block", "best.*", (F.col("best.bins") <= F.col("fewest")).alias("done")), "best-islands")
        last = epoch == EPOCHS - 1
        chosen = grown.join(best.where(F.col("done") | F.lit(last)).select("block", "island"), ["block", "island"])
        finished = chosen if finished is None else finished.unionByName(chosen)
        open_blocks = best.where("not done").select("block")
        if last or open_blocks.isEmpty():
            break
        # Each island starts the next epoch from its own packing and from that of the island before it.
        own = F.struct("island", F.lit(0).alias("parent"))
        migrated = F.struct(((F.col("island") + 1) % ISLANDS).alias("island"), F.lit(1).alias("parent"))
        islands = (
            grown.join(open_blocks, "block")
            .withColumn("start", F.explode(F.array(own, migrated)))
            .select("block", "start.island", "start.parent", "item", "length", "bin")
        )
    places = finished.select("item", (F.col("bin") * blocks + F.col("block")).alias("sequence_id"), "offset")
    return pieces.join(places, "item").drop("item")


def pack_documents(
    docs: DataFrame, vocabulary: bytes, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place in the sequence, without gaps from 0).

    Every document ends with the separator, so a NULL or empty text is one
    piece of length 1. A document that is longer than a sequence is cut from
    its end into full pieces; what is left is its first piece. Repeated rows
    are packed each. Other columns are ignored.
    """
    return packed_sequences(token_pieces(docs, vocabulary, capacity, id_column, text_column), capacity)
