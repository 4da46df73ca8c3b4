"""Recommended features: on the tables against the most used features, and on made-up accounts in separate groups."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from math import sqrt

from churnscope.plans.recommendations import feature_recommendations
from churnscope.sources.tables import load_table
from tests.conftest import data_dir

USAGE = "subscription_id long, usage_date date, feature_name string"
SUBSCRIPTIONS = "subscription_id long, account_id long, is_trial int"


def test_recommendations_are_new_to_the_account_and_about_as_good_as_the_most_used_features(spark):
    usage, subs = (load_table(spark, data_dir("sf0.01"), name) for name in ("feature_usage", "subscriptions"))
    found = feature_recommendations(usage, subs)
    accounts = {row.subscription_id: row.account_id for row in subs.where("is_trial = 0").collect()}
    logs = [row for row in usage.collect() if row.feature_name and accounts.get(row.subscription_id)]
    as_of = max(row.usage_date for row in usage.collect()) - dt.timedelta(60)
    first = {}
    for row in sorted(logs, key=lambda row: row.usage_date):
        first.setdefault((accounts[row.subscription_id], row.feature_name.strip().lower()), row.usage_date)
    known, later = defaultdict(set), defaultdict(set)
    for (account, feature), day in first.items():
        (known if day <= as_of else later)[account].add(feature)
    catalogue = set().union(*known.values())
    recommended = defaultdict(list)
    for row in sorted(found.features.collect(), key=lambda row: row["rank"]):
        recommended[row.account_id].append(row.feature_name)
        assert row["rank"] == len(recommended[row.account_id])
    for account, features in known.items():
        assert len(set(recommended[account])) == min(5, len(catalogue - features))
        assert not features & set(recommended[account])
    judged = [account for account in known if later[account]]
    hits = sum(bool(later[account] & set(recommended[account])) for account in judged) / len(judged)
    assert abs(found.hit_rate - hits) < 1e-9
    assert found.hit_rate >= found.popular_hit_rate - 1 / sqrt(len(judged))


def test_accounts_get_features_of_their_own_group(spark):
    """Made-up accounts: a small and a large group that share no feature."""
    rng = random.Random(5)
    logs, subs, groups = [], [], {}
    for account in range(1_100):
        group = "small" if account < 100 else "large"
        groups[account] = group
        subs.append((account, account, 0))
        for feature in rng.sample(range(8), rng.randrange(2, 7)):
            logs.append((account, dt.date(2024, 1, 1), f"{group}_{feature}"))
    logs.append((0, dt.date(2024, 6, 1), "small_0"))
    found = feature_recommendations(spark.createDataFrame(logs, USAGE), spark.createDataFrame(subs, SUBSCRIPTIONS))
    top = found.features.where("rank = 1").collect()
    for group in ("small", "large"):
        own = [row.feature_name.startswith(group) for row in top if groups[row.account_id] == group]
        assert sum(own) >= 0.95 * len(own)


def test_no_usage_gives_no_recommendations(spark):
    found = feature_recommendations(spark.createDataFrame([], USAGE), spark.createDataFrame([], SUBSCRIPTIONS))
    assert found.features.count() == 0
    assert found.hit_rate is None
