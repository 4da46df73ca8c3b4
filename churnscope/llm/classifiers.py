"""What the text classifiers share: bounded training samples, held-out folds and scores as columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(id_column: str, folds: int) -> Column:
    """The remainder of the CRC-32 of the id, as text, by ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    rows: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[list[str], list[int]]:
    """The texts and labels of at most ``rows`` labelled documents, picked by the hash of their ids.

    Rows without an id, a label or a text are passed over. Only the picked
    documents are sent to the driver, so ``rows`` bounds what it holds.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    picked = known.orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    found = texts.join(F.broadcast(picked), "id").select("text", "label").toArrow()
    return found["text"].to_pylist(), found["label"].to_pylist()


def text_scores(score: Callable[[str | None], float]) -> Callable[..., Column]:
    """``score`` as a function of a text column; it gets every text whole, NULL as None."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(text.as_py()) for text in texts], pa.float64())

    return scores


def with_predictions(docs: DataFrame, score: Column, held_out: Column, threshold: float, id_column: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every row of ``docs``."""
    scored = docs.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
