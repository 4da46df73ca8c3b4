"""Quality scores learned from trusted good texts and unlabelled web text.

No bad text is needed: a linear classifier minimises the non-negative unbiased
risk of positive-unlabelled learning. The share of good texts in the
unlabelled ones, which that risk needs, is estimated from the texts that look
least like good ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.classifiers import id_fold, labelled_sample, text_scores, with_predictions

#: Labelled and unlabelled texts used for training at most.
TRAINING_ROWS = 8_000

#: Labels of documents in this fold are never learned from, nor are their texts.
FOLDS, HELD_OUT_FOLD = 5, 0
THRESHOLD = 0.3

STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3

#: Shares of the texts that may count as the least good ones when the class prior is estimated.
PRIOR_TAILS = np.linspace(0.02, 0.5, 49)
SMALLEST_PRIOR = 0.05

_BYTES = np.arange(256)
_CHAR_CLASSES = [
    *([byte] for byte in _BYTES[(_BYTES > 32) & (_BYTES < 127)] if not chr(byte).isalnum()),
    [*range(ord("A"), ord("Z") + 1)],
    [*range(ord("0"), ord("9") + 1)],
    [10],
    [*range(128, 256)],
]
_CLASS_OF = np.full(256, len(_CHAR_CLASSES))
for _i, _members in enumerate(_CHAR_CLASSES):
    _CLASS_OF[_members] = _i


class Model(NamedTuple):
    """Weights of the standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """How a text is written: shares of punctuation marks, capitals, digits and others, word lengths and repetition."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    shares = np.bincount(_CLASS_OF, counts, minlength=len(_CHAR_CLASSES) + 1)[:-1] / max(1, len(data))
    words = data.split()
    n = len(words)
    repeated = sum(map(bytes.__eq__, words, words[1:])) / max(1, n)
    variety = np.log1p(len(set(words))) / np.log1p(n) if n else 0.0
    return np.concatenate([np.log1p(1000 * shares), [np.log1p(100 * repeated), variety, np.log1p(len(data) / max(1, n))]])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _descend(risk_gradient, size: int) -> np.ndarray:
    """Weights after gradient steps with momentum, each scaled by the gradient's recent size."""
    weights, moments = np.zeros(size), np.zeros((2, size))
    for step in range(1, STEPS + 1):
        gradient = risk_gradient(weights) + WEIGHT_DECAY * weights
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        weights -= LEARNING_RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    A classifier tells the two samples apart. Whatever its threshold, the
    texts above it are at least as common among the good ones as the good part
    of the unlabelled ones makes them, so the smallest ratio of the two shares
    bounds the prior.
    """
    x = np.concatenate([good, unlabelled])
    target = np.concatenate([np.ones(len(good)), np.zeros(len(unlabelled))])
    weight = np.where(target == 1, 0.5 / len(good), 0.5 / len(unlabelled))
    weights = _descend(lambda w: x.T @ (weight * (_sigmoid(x @ w) - target)), x.shape[1])
    good_scores, scores = good @ weights, unlabelled @ weights
    thresholds = np.quantile(scores, PRIOR_TAILS)
    above = [(np.mean(scores >= t) + 1 / len(scores)) / max(np.mean(good_scores >= t), 1e-9) for t in thresholds]
    return float(np.clip(min(above), SMALLEST_PRIOR, 1))


def fit(good: list[str], unlabelled: list[str], prior: float | None = None) -> Model:
    """Fit the classifier; ``prior`` is the share of good texts among ``unlabelled``, estimated if not given.

    Without texts of both kinds, every text gets the score 0.5.
    """
    size = len(features(""))
    if not good or not unlabelled:
        return Model(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    samples = [np.array([features(text) for text in texts]) for texts in (good, unlabelled)]
    mean, scale = samples[1].mean(axis=0), samples[1].std(axis=0) + 0.05
    p, u = (np.column_stack([(x - mean) / scale, np.ones(len(x))]) for x in samples)
    prior = estimate_prior(p, u) if prior is None else prior

    def gradient(weights: np.ndarray) -> np.ndarray:
        at_p, at_u = p @ weights, u @ weights
        # The loss of calling a text bad: over the unlabelled ones, less what the good ones among them add to it.
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        good_part = -prior * p.T @ _sigmoid(-at_p) / len(p)
        bad_part = u.T @ _sigmoid(at_u) / len(u) - prior * p.T @ _sigmoid(at_p) / len(p)
        return good_part + bad_part if bad_risk >= 0 else -bad_part

    weights = _descend(gradient, size + 1)
    return Model(mean, scale, weights[:-1], float(weights[-1]))


def score(text: str | None, model: Model) -> float:
    """The probability that ``text`` is good."""
    return float(_sigmoid((features(text) - model.mean) / model.scale @ model.weights + model.bias))


def learn(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> Model:
    """Fit the classifier on the documents that ``labels`` marks as good and a sample of all ``docs``."""
    learned = F.coalesce(id_fold(id_column, FOLDS) != HELD_OUT_FOLD, F.lit(False))
    trusted = labels.where(learned & (F.col(label_column) == 1))
    good, _ = labelled_sample(docs, trusted, label_column, TRAINING_ROWS, id_column, text_column)
    web = docs.where(learned).select(id_column, F.lit(0).alias("unlabelled"))
    unlabelled, _ = labelled_sample(docs, web, "unlabelled", TRAINING_ROWS, id_column, text_column)
    return fit(good, unlabelled)


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """Score every document of ``docs`` with a classifier learned from good texts and unlabelled ones.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (it was not
    to be learned from), ``score`` (0 to 1) and ``predicted`` (1 if the score
    is 0.3 or more).

    NULL and empty texts are scored as a text without any marks, words or
    repetition. Rows without an id are not learned from and not held out.
    Labels without a document, and NULL labels, are passed over. Only the text
    decides the score.
    """
    model = learn(docs, labels, id_column, text_column, label_column)
    held_out = F.coalesce(id_fold(id_column, FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scores = text_scores(lambda text: score(text, model))
    return with_predictions(docs, scores(text_column), held_out, THRESHOLD, id_column)


def good_documents(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores 0.3 or more, with all their columns."""
    model = learn(docs, labels, text_column=text_column)
    return docs.where(text_scores(lambda text: score(text, model))(text_column) >= THRESHOLD)
