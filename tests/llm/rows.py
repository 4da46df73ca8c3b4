"""Small document tables for the tests of the text operators. All texts are made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, site string, score double, shard string"

#: Five sentences of distinct words, long enough for word shingles.
SENTENCES = [
    " ".join(f"{word}{i}" for word in ("river", "stone", "lamp", "window", "garden", "paper", "cloud", "engine"))
    for i in range(5)
]


def odd_documents(spark):
    """NULLs in every column, empty, blank and very long texts, repeated rows, and columns that operators use inside."""
    texts = [
        (1, SENTENCES[0]),
        (2, SENTENCES[0]),
        (2, SENTENCES[0]),
        (3, None),
        (4, ""),
        (5, " \t\n "),
        (6, "x"),
        (7, "word " * 30_000),
        (8, "y" * 100_000),
        (None, SENTENCES[1]),
        (None, None),
        (9, "Zoë \U0001f600 said:\n" + "\n".join(SENTENCES)),
    ]
    rows = [
        (doc_id, text, None if i % 3 else "en", None if i % 4 == 0 else "site-a", None, "clash", 0.5, "clash")
        for i, (doc_id, text) in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def documents(spark, texts, source="site-a"):
    """Documents with ids from 0 and the given texts."""
    rows = [(i, text, "en", source, len(text or ""), None, None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
