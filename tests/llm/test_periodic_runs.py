"""Periodic runs against a comparison of all places and periods."""

from __future__ import annotations

import random

from churnscope.llm import periodic_runs
from tests.llm.rows import odd_documents


def brute_force(words: list[str]) -> tuple[list[tuple[int, int, int]], str]:
    """Start, length and period of every run, and the text without the repetitions."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_text(rng: random.Random) -> str:
    """Words of a small vocabulary, often with a passage that repeats and breaks off."""
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 10]))}" for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(3)):
        at, passage = rng.randrange(len(words) + 1), [f"w{rng.randrange(5)}" for _ in range(rng.randrange(1, 9))]
        words[at:at] = passage * rng.randrange(2, 12) + passage[: rng.randrange(len(passage))]
    return " ".join(words)


def check(found, texts):
    assert len(found) == len(texts)
    for row in found:
        runs, collapsed = brute_force((texts[row.doc_id] or "").split())
        assert ([tuple(run) for run in row.runs], row.collapsed) == (runs, collapsed)


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(1500)] + ["", None, "one", "a a a a a", "a a a a a a", "\x0ba\ta\r\n" * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(periodic_runs.periodic_runs(docs).collect(), texts)


def test_documents_compressed_alone_or_together_have_the_same_runs(monkeypatch):
    rng = random.Random(5)
    documents = [made_up_text(rng).encode().split() for _ in range(200)]
    together = periodic_runs.document_runs(documents)
    alone = {i: runs[0] for i, words in enumerate(documents) if (runs := periodic_runs.document_runs([words]))}
    assert {i: runs.tolist() for i, runs in together.items()} == {i: runs.tolist() for i, runs in alone.items()}


def test_long_texts_are_searched_whole():
    rng = random.Random(6)
    passage = [b"%d" % rng.randrange(50_000) for _ in range(1000)]
    words = [b"start", *passage * 300, b"end"]
    assert periodic_runs.document_runs([words])[0].tolist() == [[1, 300_000, 1000]]


def test_odd_rows_and_digests(spark):
    docs = odd_documents(spark)
    rows = periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()
    assert len(rows) == docs.count()
    found = {row.doc_id: tuple(row)[1:6] for row in rows}
    assert found[7] == (1, 0, 30_000, 1, 30_000_000)
    assert found[3] == found[4] == found[8] == (0, None, None, None, None)
    # The hash of no text, both for no runs and for no words.
    assert {row[i] for row in rows if row.doc_id in (3, 4, 5) for i in (6, 7)} == {
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    }
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
