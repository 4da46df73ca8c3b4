"""Shards and sequences hold every document once and stay within their limits."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnscope.llm import packing, sharding, token_counts
from tests.llm.rows import documents


def test_only_oversized_shards_are_split(spark):
    rows = [(i, "x" * (i % 7 * 10)) for i in range(400)] + [(1000, "y" * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(docs, 300).collect()
    assert sorted(row.doc_id for row in found) == sorted(i for i, _ in rows)
    sizes = defaultdict(list)
    for row in found:
        sizes[row.shard].append(row.n_bytes)
    for shard, members in sizes.items():
        assert sum(members) <= 300 or len(members) == 1
        parent = sum(sum(other) for name, other in sizes.items() if name.startswith(shard[:-1]))
        assert parent > 300
    assert all(row.shard_bytes == sum(sizes[row.shard]) and row.shard_rows == len(sizes[row.shard]) for row in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_rows_that_repeat_an_id_are_split_too(spark):
    docs = spark.createDataFrame([(5, "x" * 10)] * 300 + [(None, "z")] * 3, "doc_id long, text string")
    found = sharding.assign_shards(docs, 100).collect()
    assert len(found) == 303 and max(row.shard_bytes for row in found) <= 100


def test_shard_files_hold_the_documents(spark, scratch_dir):
    docs = documents(spark, ["text " * i for i in range(50)]).drop("shard")
    shards = sharding.assign_shards(docs, 1000)
    sharding.write_shards(docs, shards, f"{scratch_dir}/shards")
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted((row.doc_id, row.text) for row in stored.collect()) == [(i, "text " * i) for i in range(50)]
    folders = [name for name in os.listdir(f"{scratch_dir}/shards") if name.startswith("shard=")]
    files = [name for folder in folders for name in os.listdir(f"{scratch_dir}/shards/{folder}") if name.endswith(".parquet")]
    assert len(files) == len(folders) == shards.select("shard").distinct().count()


def test_shard_files_hold_rows_without_an_id_and_repeated_ids(spark, scratch_dir):
    rows = [(None, "a" * 60), (None, "b" * 60), (None, None), (7, "c" * 60), (7, "d" * 60), (8, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sharding.write_shards(docs, sharding.assign_shards(docs, 100), f"{scratch_dir}/shards")
    stored = spark.read.parquet(f"{scratch_dir}/shards").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, stored))) == sorted(map(str, rows))


TEXTS = [
    "", " ", "plain words here", "it's  'tis\n\n  odd\tspacing ", "Zoë \U0001f600 日本語 12 345", "<|endoftext|> is text",
    "a" * 3000, "long document " * 3000, "tail", "in the  <|endoftext|>  middle<|endoftext|>", "<|endoftext|", "<|endoftext|><|endoftext|>x",
]


def test_sequences_hold_every_id_of_every_document(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        found = packing.pack_documents(documents(spark, TEXTS), file.read()).collect()
    pieces = defaultdict(list)
    for row in sorted(found, key=lambda row: row.piece):
        pieces[row.doc_id].append(row)
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for number, row in enumerate(pieces[doc_id]):
            assert (row.piece, row.start) == (number, at)
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            assert row.length == 2048 or number == 0
            at += row.length
        assert at == len(ids)
    sequences = defaultdict(list)
    for row in sorted(found, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert max(map(sum, sequences.values())) <= 2048
    assert len(sequences) == -(-sum(row.length for row in found) // 2048)


BLANKS = " " * 2_000_000


@pytest.mark.parametrize(
    "text",
    [
        f"one{BLANKS}two",
        "one" + "\n" * 1_500_000 + "two\n" + " \t" * 600_000,
        f"one{BLANKS}<|endoftext|>{BLANKS}two{BLANKS}<|endoftext|>",
    ],
)
def test_long_white_space_has_the_ids_of_the_vocabulary(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ids = np.frombuffer(packing.token_ids(text, file.read()), dtype="<u4")
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.SEPARATOR]


def test_crossover_and_evolution_keep_every_piece():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 300).tolist()
    first = packing.evolve(lengths, [], 100, seed=1)
    second = packing.evolve(lengths, [], 100, seed=2)
    child = packing.crossover(lengths, first, second, 100, rng)
    for packed in (first, second, child, packing.evolve(lengths, [first, second], 100, seed=3)):
        assert sorted(item for members in packed for item in members) == list(range(300))
        assert max(sum(lengths[i] for i in members) for members in packed) <= 100
    assert len(first) <= 1.03 * sum(lengths) / 100 + 1


def _best_split(word: str, scores: dict[str, float]) -> int:
    splits = []
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            tokens = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            if all(token in scores for token in tokens):
                splits.append((-sum(scores[token] for token in tokens), len(tokens)))
    return min(splits)[1]


def test_token_counts_are_those_of_the_best_split():
    scores = {"▁": -4.0, "a": -3.0, "b": -3.5, "ab": -4.5, "▁a": -5.0, "ba": -4.25, "aba": -9.0, "▁abab": -7.0}
    words = ["▁" + "".join("ab"[i >> bit & 1] for bit in range(n)) for n in range(1, 8) for i in range(2**n)]
    counts = token_counts.count_words(words, token_counts.suffix_scores(scores))
    assert counts == {word: _best_split(word, scores) for word in words}


@pytest.mark.parametrize("text, words, tokens", [("ab é", 2, 4), (None, 0, 0), ("", 0, 0)])
def test_documents_add_up_their_words(spark, text, words, tokens):
    found = token_counts.token_counts(documents(spark, [text]), {"▁": -1.0, "ab": -1.0}).first()
    assert (found.n_words, found.n_tokens) == (words, tokens + (words and 1 if text == "ab é" else 0))


def test_very_long_words_are_counted_whole(spark):
    scores = {"▁": -4.0, "a": -3.0, "b": -3.5, "ab": -4.5, "▁a": -5.0, "ba": -4.25, "aba": -5.5, "bbab": -7.0}
    rng = np.random.default_rng(6)
    word = "".join(rng.choice(["a", "b", "é"], 150_000, p=[0.5, 0.49, 0.01]))
    expected = token_counts.count_words(["▁" + word], token_counts.suffix_scores(scores))["▁" + word]
    found = token_counts.token_counts(documents(spark, [word, f"ab {word}"]), scores).collect()
    assert sorted((row.n_words, row.n_tokens) for row in found) == [(1, expected), (2, expected + 2)]
