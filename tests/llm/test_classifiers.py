"""The trained operators on held-out documents, and benchmark passages against exact search."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from churnscope.llm import decontamination, jobs, quality, secrets
from tests.conftest import data_dir


def _held_out(spark, scores, label):
    labels = jobs.read_table(spark, data_dir("sf0.1"), "labels").selectExpr("doc_id", f"{label} as label")
    rows = scores.where("held_out").join(labels.dropna(), "doc_id").collect()
    return Counter((row.label, row.predicted) for row in rows)


def test_toxic_documents_are_found(spark):
    found = _held_out(spark, jobs.document_toxicity(spark, data_dir("sf0.1")), "toxic")
    assert found[1, 1] >= 0.75 * (found[1, 1] + found[1, 0])
    assert found[0, 1] <= 0.02 * (found[0, 1] + found[0, 0])


def test_good_documents_are_kept_and_others_go(spark):
    found = _held_out(spark, jobs.document_quality(spark, data_dir("sf0.1")), "quality")
    assert found[1, 1] >= 0.98 * (found[1, 1] + found[1, 0])
    assert found[0, 0] >= 0.9 * (found[0, 1] + found[0, 0])


def test_class_prior_is_near_the_share_of_good_texts():
    rng = random.Random(1)

    def text(good):
        return " ".join(rng.choice(["tree", "house", "walk", "blue"]) + ("" if good else "!!") for _ in range(60))

    trusted, web = [text(True) for _ in range(400)], [text(i % 10 < 7) for i in range(1000)]
    model = quality.fit(trusted, web)
    assert quality.score(text(True), model) > 0.5 > quality.score(text(False), model)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(2)
    return [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 60)))) for i in range(60)]


def test_edited_passages_are_found_by_their_similarity(items):
    """Windows that brute force finds similar are found, whatever their fingerprints."""
    rng = random.Random(3)
    index = decontamination.PassageIndex(items)
    for item_id, text in items:
        words = text.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "edited"
        document = ["before"] * rng.randrange(30) + words + ["after"] * rng.randrange(30)
        width = min(5, len(text.split()))
        target = Counter(decontamination._shingles(text.encode().split(), width))
        n = min(len(text.split()), len(document))
        best = max(
            decontamination.similarity(
                Counter(decontamination._shingles([w.encode() for w in document[i : i + n]], width)), target
            )
            for i in range(len(document) - n + 1)
        )
        found = {passage.item_id: passage.similarity for passage in index.passages(" ".join(document))}
        assert found.get(item_id, 0) == (pytest.approx(best) if best >= 0.8 else 0)


def test_scanner_tells_keys_from_look_alikes(spark):
    """All keys and file names here are made up for the test."""
    rng = random.Random(4)

    def value():
        return "".join(rng.choice("0123456789abcdef") for _ in range(40))

    def finding(i):
        if i % 2:
            return f'then set token = "{value()}" and go', 1
        return f"then see commit {value()} and go", 0

    train = spark.createDataFrame([finding(i) for i in range(400)], "text string, is_secret int")
    test = [finding(i) for i in range(100)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(test)], "doc_id long, text string")
    found = {row.doc_id: row.is_secret for row in secrets.train(train).scan(docs).collect()}
    assert len(found) == 100
    assert sum(found[i] == bool(label) for i, (_, label) in enumerate(test)) >= 97


def test_every_value_of_a_word_is_a_candidate(spark):
    """The keys are made up for the test."""
    keys = ["abcdefgh12345678", "ijklmnop87654321"]
    text = f'see {{"path":"only-letters-in-this-one","a":"{keys[0]}","b":"{keys[1]}"}} there'
    docs = spark.createDataFrame([(text,)], "text string")
    found = secrets.candidates(docs, {}).select("word_index", "value", "neighbours").collect()
    values = ["only-letters-in-this-one", *keys]
    assert [(row.word_index, row.value, row.neighbours) for row in found] == [(1, key, ["see", "there"]) for key in values]


@pytest.mark.parametrize(
    "text, value",
    [
        ("use password=hunter2! now", "hunter2!"),
        ("password: p@ss,w0$d.x now", "p@ss,w0$d.x"),
        ("api_key: abcdefghijklmnopqrst", "abcdefghijklmnopqrst"),
        ('{"db":{"user":"me","password":"a=b;c:d"}}', "a=b;c:d"),
        ("the password is xY9$ today", "xY9$"),
        ("key abcdefghijklmnopqrst", "abcdefghijklmnopqrst"),
        ('passphrase = "correct horse battery" here', "correct horse battery"),
        ("postgres://me:hunter2@db:5432/x", "hunter2"),
    ],
)
def test_values_after_a_name_or_credential_word_are_candidates(spark, text, value):
    """The passwords and keys are made up for the test."""
    docs = spark.createDataFrame([(text,)], "text string")
    assert value in [row.value for row in secrets.candidates(docs, {}).collect()]
