"""Spelling variants: rare words that are one letter away from a frequent one.

Letters are hashed to a few symbols, so the reduced words that one edit can
lead to are few enough to be listed: every word is joined with the words whose
reduced form is at most one edit away from its own, and the words themselves
decide. A word's form is the near word that is much more frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnscope.llm.frames import stored

#: What words are made of: ASCII letters and the letters of the Latin-1 block.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0xC0, 0x100)]))
#: Letters are hashed to so many symbols.
SYMBOLS = 8
#: Reduced words are compared by their value to this base, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Keys that are computed at once, about.
KEY_BLOCK = 2**21

MIN_LETTERS = 6
MIN_COUNT = 5
#: A near word is a word's form if it occurs at least so many times as often.
FREQUENCY_RATIO = 5


def word_counts(docs: DataFrame, text_column: str, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` for each word of the texts, with A-Z in lower case, that is long and frequent enough."""
    capitals, small = LETTERS[26:52], LETTERS[:26]
    words = F.split(F.translate(text_column, capitals, small), "[^A-Za-zÀ-ÿ]+")
    found = docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_letters)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _edit_keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length, as rows of symbols from 1 on: the key of each, and the keys of all strings one edit away.

    The key of a string is the sum of its symbols, each times a power of
    ``BASE`` by its place, modulo 2**64. Its parts before and after an edit
    only have to be shifted, so no edited string is written out.
    """
    n, length = symbols.shape
    powers = np.cumprod(np.full(length + 1, BASE, dtype=np.uint64)) * _INVERSE
    before = np.concatenate([np.zeros((n, 1), dtype=np.uint64), np.cumsum(symbols * powers[:-1], axis=1, dtype=np.uint64)], axis=1)
    own = before[:, -1:]
    after = own - before
    new = np.arange(1, SYMBOLS + 1, dtype=np.uint64) * powers[:, None]
    deleted = before[:, :-1] + after[:, 1:] * _INVERSE
    replaced = (before[:, :-1] + after[:, 1:])[:, :, None] + new[:-1]
    inserted = (before + after * BASE)[:, :, None] + new
    return own[:, 0], np.concatenate([deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)], axis=1)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and the symbols of ``words`` of one length at a time, in blocks that bound the keys held at once."""
    lengths = np.array([*map(len, words)])
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for at in range(0, len(places), block := KEY_BLOCK // (2 * SYMBOLS * length) + 1):
            part = places[at : at + block]
            letters = np.frombuffer("".join(words[i] for i in part.tolist()).encode("latin-1"), dtype=np.uint8)
            yield part, letters.reshape(-1, length) % np.uint64(SYMBOLS) + np.uint64(1)


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and ``key`` for every different key that is at most one edit away from a word."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for places, symbols in _by_length(batch.column(1).to_pylist()):
            keys = np.sort(_edit_keys(symbols)[1], axis=1)
            new = np.concatenate([np.full((len(keys), 1), True), keys[:, 1:] != keys[:, :-1]], axis=1)
            columns = [np.repeat(ids[places], new.sum(axis=1)), keys[new].view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "key"])


@F.arrow_udf(LongType())
def _own_key(words: pa.Array) -> pa.Array:
    keys = np.empty(len(words), dtype=np.uint64)
    for places, symbols in _by_length(words.to_pylist()):
        keys[places] = _edit_keys(symbols)[0]
    return pa.array(keys.view(np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``near`` and ``near_n`` for all pairs of ``words`` (``id``, ``word``, ``n``) that are exactly one edit apart.

    Different strings may share a key. That only adds candidates, and the
    words themselves decide.
    """
    keys = words.select("id", "word").mapInArrow(_neighbourhoods, "id long, key long")
    others = words.select(F.col("id").alias("near_id"), _own_key("word").alias("key"))
    pairs = keys.join(others, "key").where("id != near_id").select("id", "near_id")
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pairs.join(words.select("id", "word"), "id").join(near, "near_id")
    return found.where(F.levenshtein("word", "near", 1) == 1).select("id", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each word with a form: the last form that is reached from it.

    Each pass follows twice as many steps as the one before. Counts grow with
    every step, so there are no circles and few passes.
    """
    paths = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(paths.join(further, "root", "left"), "spelling-steps")
        paths = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return paths


def spelling_variants(
    docs: DataFrame,
    text_column: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    ratio: int = FREQUENCY_RATIO,
) -> DataFrame:
    """The words of all texts, and which frequent word each is a variant of.

    Returns one row per word: ``word``, ``form`` (the near word that occurs
    most, if at least ``ratio`` times as often; of equally frequent ones the first
    in code-point order), ``root`` (the last word that forms lead to, or the word
    itself), ``n``, ``n_near`` (words one edit apart) and ``form_n``.

    Words are runs of ASCII and Latin-1 letters, with A-Z in lower case. NULL and
    empty texts have none. Repeated rows count each; other columns are ignored.
    """
    counts = word_counts(docs, text_column, min_letters, min_count)
    words = stored(counts.withColumn("id", F.monotonically_increasing_id()), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.order") >= ratio * F.col("n")
    judged = stored(
        words.join(near, "id", "left").select(
            "word",
            F.when(enough, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
