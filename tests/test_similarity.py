"""Feature co-occurrence and similar accounts against brute-force pair enumeration.

The small tables are built here, with the awkward rows the analyses must
handle: trial rows, NULL accounts and feature names, repeated subscription
rows, names differing only in case or blanks, single-feature accounts and
tied similarities. The blocked similarity search is also run with tiny
blocks so that the per-block top lists and their merge are exercised.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from churnscope.plans import similarity
from churnscope.sources.tables import SCHEMAS, load_table
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

# (subscription_id, account_id, is_trial): 3 and 4 both belong to account 30;
# 5 is a trial row; 6 has no account; subscription 2 is exported twice.
SUBSCRIPTIONS = [
    (1, 10, 0),
    (2, 20, 0),
    (2, 20, 0),
    (3, 30, 0),
    (4, 30, 0),
    (5, 40, 1),
    (6, None, 0),
    (7, 50, 0),
    (8, 60, 0),
    (9, 70, 0),
]

# (subscription_id, feature_name)
USAGE = [
    (1, "alerts"),
    (1, "export"),
    (1, "export"),
    (1, None),
    (2, "alerts"),
    (2, "export"),
    (3, "alerts"),
    (4, "Export "),
    (4, "search"),
    (5, "alerts"),
    (5, "export"),
    (6, "alerts"),
    (7, "search"),
    (8, "zones"),
    (9, "alerts"),
    (9, "export"),
    (9, "search"),
    (99, "alerts"),
]


def _tables(spark):
    day = dt.date(2024, 1, 1)
    subs = spark.createDataFrame(
        [
            (sid, acc, day, None, "Basic", 1, Decimal("10.00"), trial, 0, 0, "monthly", 1)
            for sid, acc, trial in SUBSCRIPTIONS
        ],
        SCHEMAS["subscriptions"],
    )
    usage = spark.createDataFrame(
        [
            (i, sid, day, name, 0, 1, 60, 0, dt.datetime(2024, 1, 2))
            for i, (sid, name) in enumerate(USAGE)
        ],
        SCHEMAS["feature_usage"],
    )
    return usage, subs


def _feature_sets():
    paid = defaultdict(list)
    for sid, acc, trial in SUBSCRIPTIONS:
        if trial == 0 and acc is not None:
            paid[sid].append(acc)
    sets = defaultdict(set)
    for sid, name in USAGE:
        for acc in paid.get(sid, []):
            if name is not None:
                sets[acc].add(name)
    return dict(sets)


def _pct(num, den):
    return float((Decimal(100 * num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_cooccurrence_matches_brute_force(spark):
    sets = _feature_sets()
    counts = defaultdict(int)
    for features in sets.values():
        for a, b in itertools.combinations(sorted(features, key=lambda s: s.encode()), 2):
            counts[(a, b)] += 1
    expected = [(a, b, n, _pct(n, len(sets))) for (a, b), n in counts.items()]
    usage, subs = _tables(spark)
    got = similarity.feature_cooccurrence_pairs(usage, subs)
    assert got.columns == ["feature_a", "feature_b", "accounts", "share_pct"]
    assert_same_rows(got.collect(), expected)
    assert ("Export ", "alerts", 1, _pct(1, len(sets))) in [tuple(r) for r in got.collect()]


def _brute_neighbours(sets, k):
    rows = []
    for a, fa in sets.items():
        scored = []
        for b, fb in sets.items():
            if a == b:
                continue
            shared = len(fa & fb)
            if shared:
                scored.append((-(shared / len(fa | fb)), b))
        for rank, (neg, b) in enumerate(sorted(scored)[:k], start=1):
            rows.append((a, rank, b, -neg))
    return rows


@pytest.mark.parametrize("block_accounts", [1, 2, 4096])
def test_similar_accounts_matches_brute_force(spark, block_accounts):
    usage, subs = _tables(spark)
    got = similarity.similar_accounts(usage, subs, k=2, block_accounts=block_accounts)
    assert got.columns == ["account_id", "rank", "neighbor_id", "similarity"]
    assert_same_rows(got.collect(), _brute_neighbours(_feature_sets(), 2))


def test_similar_accounts_ties_keep_smaller_neighbour(spark):
    usage, subs = _tables(spark)
    rows = {(r.account_id, r.rank): r for r in similarity.similar_accounts(usage, subs, k=5).collect()}
    # Accounts 10 and 20 hold the same two features: each is the other's
    # nearest; account 70 holds both plus "search", tying 10 and 20 for it.
    assert rows[(10, 1)].neighbor_id == 20 and rows[(10, 1)].similarity == 1.0
    assert rows[(70, 1)].neighbor_id == 10 and rows[(70, 2)].neighbor_id == 20
    # Account 60's only feature is used by nobody else: no neighbours.
    assert not any(key[0] == 60 for key in rows)


def test_similar_accounts_with_a_hot_feature_set(spark):
    """Forty accounts share one feature set: only its smallest ids are scored
    pairwise, and the other members take their neighbours from the set."""
    day = dt.date(2024, 1, 1)
    owners = [(100 + i, 1000 + i) for i in range(40)] + [(1, 1), (2, 2), (3, 3)]
    names = {1: ["alerts"], 2: ["alerts", "export", "search"], 3: ["zones"]}
    subs = spark.createDataFrame(
        [(sid, acc, day, None, "Basic", 1, Decimal("10.00"), 0, 0, 0, "monthly", 1) for sid, acc in owners],
        SCHEMAS["subscriptions"],
    )
    usage_rows = [(sid, n) for sid, _ in owners for n in names.get(sid, ["alerts", "export"])]
    usage = spark.createDataFrame(
        [(i, sid, day, n, 0, 1, 60, 0, dt.datetime(2024, 1, 2)) for i, (sid, n) in enumerate(usage_rows)],
        SCHEMAS["feature_usage"],
    )
    sets = {acc: set(names.get(sid, ["alerts", "export"])) for sid, acc in owners}
    for block_accounts in (1, 7, 4096):
        got = similarity.similar_accounts(usage, subs, k=5, block_accounts=block_accounts)
        assert_same_rows(got.collect(), _brute_neighbours(sets, 5))


def test_only_sets_that_can_be_alike_are_compared(monkeypatch):
    """Most pairs of sets are ruled out by their counts, and the rest still gives the exact neighbours."""
    random = np.random.default_rng(5)
    kinds = [random.choice(150 if i % 50 == 0 else 60, 2 + i % 45, replace=False) for i in range(300)]
    sets = {i: set(np.delete(kinds[i % 300], random.integers(2 + i % 300 % 45)).tolist()) for i in range(3000)}
    features = [np.isin(np.arange(192), list(held)) for held in sets.values()]
    bits = [row.tobytes() for row in np.packbits(features, axis=1, bitorder="little")]
    compared = []
    shared = similarity._shared
    monkeypatch.setattr(similarity, "_shared", lambda a, b: compared.append(shared(a, b).size) or shared(a, b))
    got = similarity._block_top(
        pd.DataFrame({"query_id": list(sets)[:900], "query_bits": bits[:900]}),
        pd.DataFrame({"candidate_id": list(sets), "candidate_bits": bits}),
        5,
    )
    assert sum(compared) < 900 * 3000 / 2
    ranked = got.sort_values(["account_id", "similarity", "neighbor_id"], ascending=[True, False, True])
    for account, rows in ranked[ranked["account_id"] < 120].groupby("account_id"):
        scores = sorted((-len(sets[account] & o) / len(sets[account] | o), i) for i, o in sets.items() if i != account)
        expected = [(i, -score) for score, i in scores[:5] if score < 0]
        assert list(zip(rows["neighbor_id"], rows["similarity"], strict=True)) == expected


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_similar_accounts_small_blocks_match_sql(spark, data_set):
    root = data_dir(data_set)
    expected = duckdb_over(root).execute(similarity.SIMILAR_ACCOUNTS_SQL).fetchall()
    usage = load_table(spark, root, "feature_usage")
    subs = load_table(spark, root, "subscriptions")
    got = similarity.similar_accounts(usage, subs, block_accounts=64)
    assert_same_rows(got.collect(), expected)
