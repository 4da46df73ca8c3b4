"""Ticket topics on made-up tickets whose groups share no word."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from churnscope.plans.topics import ticket_topics

TICKETS = "ticket_id long, account_id long, subject string, body string"
CHURN = "account_id long"


@pytest.mark.parametrize("sizes", [(100, 900), (100, 100, 100, 100, 600), (150, 150, 150)])
def test_groups_without_a_common_word_get_topics_of_their_own(spark, sizes):
    rng = random.Random(len(sizes))
    rows, group_of = [], []
    for group, size in enumerate(sizes):
        vocabulary = [f"{chr(945 + group)}ö{chr(97 + i % 26)}{i}" for i in range(50)]
        for _ in range(size):
            words = rng.choices(vocabulary, k=rng.choice([10, 12, 30, 800]))
            rows.append((len(rows), group, words[0].upper(), " ".join(words[1:])))
            group_of.append(group)
    found = ticket_topics(spark.createDataFrame(rows, TICKETS), spark.createDataFrame([(0,), (0,)], CHURN))
    topics = {row.ticket_id: row.topic for row in found.tickets.collect()}
    members = Counter((topics[ticket], group) for ticket, group in enumerate(group_of))
    main = {topic: max(range(len(sizes)), key=lambda group: members[topic, group]) for topic in set(topics.values())}
    for group, size in enumerate(sizes):
        assert sum(main[topics[ticket]] == group for ticket, own in enumerate(group_of) if own == group) >= 0.9 * size
    for row in found.words.where("rank = 1").collect():
        assert row.topic not in main or row.word[0] == chr(945 + main[row.topic])
    churned = [row for row in found.shares.collect() if row.churn_segment == "Churned"]
    assert sum(row.tickets for row in churned) == sizes[0]
    assert sum(row.share_pct for row in churned) == pytest.approx(100, abs=0.1)


def test_tickets_without_words_or_account_keep_their_row(spark):
    rows = [(1, None, None, None), (2, 7, " ?! ", ""), (3, 7, "Refund", None), (3, 7, "Refund", None)]
    churn = spark.createDataFrame([(7,), (None,)], CHURN)
    found = ticket_topics(spark.createDataFrame(rows, TICKETS), churn).tickets.collect()
    assert sorted((row.ticket_id, row.topic is None, row.churn_segment) for row in found) == [
        (1, True, "Retained"), (2, True, "Churned"), (3, False, "Churned"), (3, False, "Churned"),
    ]
    wordless = ticket_topics(spark.createDataFrame(rows[:2], TICKETS), churn)
    assert [row.topic for row in wordless.tickets.collect()] == [None, None]
    assert wordless.words.count() == 0
