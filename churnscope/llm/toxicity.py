"""Toxicity scores from a linear classifier over character n-grams.

Whether an n-gram occurs in a text is scaled by its naive Bayes log-count
ratio: how much more common it is among toxic training texts than among
others. A logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.classifiers import id_fold, labelled_sample, text_scores, with_predictions

#: Characters per n-gram, and the bits of its hash.
SIZES = (4, 6)
HASH_BITS = 20

#: n-grams are left out if their log-count ratio is nearer to 0 than so many of its standard errors, so may be chance.
MIN_ERRORS = 3.0

#: Labelled texts used for training at most.
TRAINING_ROWS = 8_000

STEPS = 150
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3

#: Labels of documents in this fold are never learned from.
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3

#: Characters whose n-grams are hashed at once, which bounds the memory that a very long text takes.
TEXT_BLOCK = 2**20

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """The weight of each n-gram hash (0 for those left out) and the score's offset."""

    weights: np.ndarray
    bias: float


def ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """The hashed n-grams of ``text`` in lower case, block by block; white space of any kind counts as one space."""
    text = f" {' '.join((text or '').lower().split())} "
    for at in range(0, len(text), TEXT_BLOCK):
        block = text[at : at + TEXT_BLOCK + max(SIZES) - 1]
        chars = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        for size in SIZES:
            n = len(chars) - size + 1
            if n > 0:
                mixed = np.zeros(n, dtype=np.uint64)
                for i in range(size):
                    mixed = (mixed + chars[i : i + n]) * _MIX
                    mixed ^= mixed >> np.uint64(32)
                yield (mixed * _MIX >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _present(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct n-grams of ``text``, of those that ``wanted`` marks."""
    found = [h if wanted is None else h[wanted[h]] for h in ngram_hashes(text)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)


def fit(texts: list[str], labels: list[int]) -> Model:
    """Fit the classifier; without texts of both labels, every text gets the share of label 1 (0.5 if there is none)."""
    y = np.array(labels, dtype=np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    counts = np.zeros((2, 2**HASH_BITS))
    for text, label in zip(texts, labels):
        counts[label, _present(text)] += 1
    smoothed = (counts + 1) / (np.bincount(np.array(labels, dtype=int), minlength=2)[:, None] + 2)
    ratio = np.log(smoothed[1] / smoothed[0])
    ratio[np.abs(ratio) < MIN_ERRORS * np.sqrt((1 / (counts + 1)).sum(axis=0))] = 0
    bias = float(np.log(share / (1 - share)))
    if y.min(initial=1) == y.max(initial=0) or not ratio.any():
        return Model(np.zeros(2**HASH_BITS, dtype=np.float32), bias)
    rows = [_present(text, ratio != 0) for text in texts]
    row = np.repeat(np.arange(len(rows)), [len(features) for features in rows])
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    scale = ratio[used]
    weights = np.zeros(len(used))
    moments = np.zeros((2, len(used) + 1))
    for step in range(1, STEPS + 1):
        margin = bias + np.bincount(row, (weights * scale)[column], minlength=len(y))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        gradient = np.append(scale * np.bincount(column, error[row], minlength=len(used)), error.sum())
        gradient[:-1] += WEIGHT_DECAY * weights
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        move = LEARNING_RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    full = np.zeros(2**HASH_BITS, dtype=np.float32)
    full[used] = weights * scale
    return Model(full, bias)


def score(text: str | None, model: Model) -> float:
    """The probability that ``text`` is toxic."""
    margin = model.bias + float(model.weights[_present(text, model.weights != 0)].sum())
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> DataFrame:
    """Score every document of ``docs`` with a classifier learned from ``labels``.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (its label
    was not to be learned from), ``score`` (0 to 1) and ``predicted`` (1 if
    the score is 0.3 or more).

    NULL and empty texts have no n-grams and get the score of an average text.
    Rows without an id are not held out. Labels without a document, and NULL
    labels, are passed over. Only the text decides the score.
    """
    held_out = F.coalesce(id_fold(id_column, FOLDS) == HELD_OUT_FOLD, F.lit(False))
    model = fit(*labelled_sample(docs, labels.where(~held_out), label_column, TRAINING_ROWS, id_column, text_column))
    scores = text_scores(lambda text: score(text, model))
    return with_predictions(docs, scores(text_column), held_out, THRESHOLD, id_column)
