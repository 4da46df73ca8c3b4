"""What customers write to support about, and how churned accounts' topics differ from those of retained ones."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import ratio, sort_small
from churnscope.operators.churn import with_churned_flag
from churnscope.sources.sinks import stored

TOPICS = 10
#: Words that tell topics apart, at most: the most frequent ones.
VOCABULARY = 20_000
#: Words that describe a topic.
TYPICAL_WORDS = 10
#: Steps of learning, and the share of all tickets that each of them reads.
STEPS = 20
SHARE_PER_STEP = 0.25
SEED = 11

_WORDS_SCHEMA = "topic int, rank int, word string"


class TicketTopics(NamedTuple):
    tickets: DataFrame
    words: DataFrame
    shares: DataFrame


def typical_words(weights: np.ndarray, vocabulary: list[str]) -> list[tuple[int, int, str]]:
    """``(topic, rank, word)`` of the words that are frequent in a topic and more so than in the others.

    ``weights`` has a row per word and a column per topic.
    """
    share = weights / weights.sum(axis=0)
    typical = share * np.log(share / share.mean(axis=1, keepdims=True))
    order = np.argsort(-typical, axis=0, kind="stable")[:TYPICAL_WORDS]
    return [(topic, rank, vocabulary[i]) for topic, column in enumerate(order.T.tolist()) for rank, i in enumerate(column, 1)]


def ticket_topics(tickets: DataFrame, churn: DataFrame, topics: int = TOPICS) -> TicketTopics:
    """The main topic of every ticket, learned from all subjects and bodies.

    ``tickets`` has a row per ticket: ``ticket_id``, ``topic`` (from 0; NULL
    without any word) and ``churn_segment`` ("Churned" if the account ever
    churned, else "Retained", also for unknown accounts). ``words`` lists the
    most typical words of each topic, ``topic, rank, word``. ``shares`` has
    ``churn_segment, topic, tickets, share_pct``: each topic's share of the
    segment's tickets.

    Latent Dirichlet allocation takes every ticket as a mixture of topics and
    every topic as a mixture of words. Each task sends only sums per topic and
    word, so the exchanged data does not grow with the number of tickets.
    """
    spark = tickets.sparkSession
    segmented = with_churned_flag(tickets.select("ticket_id", "account_id", "subject", "body"), churn)
    texts = segmented.select(
        "ticket_id",
        F.when(F.col("is_churned"), "Churned").otherwise("Retained").alias("churn_segment"),
        F.concat_ws(" ", "subject", "body").alias("text"),
    )
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+")
    split = stored(tokens.transform(texts).drop("text"), "ticket-words")
    written = split.where(F.size("words") > 0)
    if written.isEmpty():
        grouped = split.withColumn("topic", F.lit(None).cast("int"))
        words = spark.createDataFrame([], _WORDS_SCHEMA)
    else:
        counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY).fit(written)
        vectors = counter.transform(written).select("ticket_id", "churn_segment", "features")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        vectors = stored(vectors.repartition(parts), "ticket-vectors")  # each step is far more work than reading
        model = LDA(k=topics, maxIter=STEPS, subsamplingRate=SHARE_PER_STEP, seed=SEED).fit(vectors)
        mixture = vector_to_array("topicDistribution")
        main = (F.array_position(mixture, F.array_max(mixture)) - 1).cast("int")
        wordless = split.where(F.size("words") == 0).select("ticket_id", "churn_segment", F.lit(None).cast("int").alias("topic"))
        grouped = model.transform(vectors).select("ticket_id", "churn_segment", main.alias("topic")).unionByName(wordless)
        words = spark.createDataFrame(typical_words(model.topicsMatrix().toArray(), counter.vocabulary), _WORDS_SCHEMA)
    result = stored(grouped.select("ticket_id", "topic", "churn_segment"), "ticket-topics")
    counts = result.groupBy("churn_segment", "topic").agg(F.count("*").alias("tickets"))
    in_segment = F.sum("tickets").over(Window.partitionBy("churn_segment"))
    shares = counts.withColumn("share_pct", ratio(F.col("tickets"), in_segment, 2, scale=100))
    return TicketTopics(result, words, sort_small(shares, "churn_segment", "topic"))
