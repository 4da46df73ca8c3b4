"""Features that an account is likely to adopt next, from what accounts with similar features use."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.plans.similarity import indicator, pair_counts
from churnscope.sources.sinks import stored

#: Days at the end of the data that are left out, to judge the recommendations on what was adopted then.
JUDGED_DAYS = 60
#: Recommendations for each account.
FEATURES = 5
#: Accounts added to the found and to the expected number of each pair, so that rare features prove little.
PRIOR_ACCOUNTS = 1.0
#: Pairs within so many standard errors of the expected number tell nothing; the others count by how far they are beyond.
CHANCE_ERRORS = 2


class Recommendations(NamedTuple):
    features: DataFrame
    hit_rate: float | None
    popular_hit_rate: float | None


def first_uses(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """``account_id``, ``feature_name`` and ``first_used``: the first day of use on a paid subscription."""
    paid = subs.where("is_trial = 0 AND account_id IS NOT NULL").select("subscription_id", "account_id").distinct()
    return (
        usage.where("feature_name IS NOT NULL")
        .select("subscription_id", "usage_date", F.lower(F.btrim("feature_name", F.lit(" \t\n\r"))).alias("feature_name"))
        .join(paid, "subscription_id")
        .groupBy("account_id", "feature_name")
        .agg(F.min("usage_date").alias("first_used"))
    )


def adoption_scores(users: np.ndarray, together: np.ndarray) -> np.ndarray:
    """By how much each used feature (row) makes each other feature (column) likelier, as a logarithm.

    ``users`` counts the accounts of each feature and ``together`` those of
    each pair. A pair is compared with the number to be expected if the users
    of the one feature chose their others by popularity alone. Their total
    number of features stays as it is: otherwise every rare feature would look
    likely for busy accounts, which use a bit of everything.
    """
    others = np.maximum(users.sum() - users, 1)
    expected = users[:, None] * together.sum(axis=0) / others
    errors = (together - expected) ** 2 / (expected + PRIOR_ACCOUNTS)
    proven = np.maximum(0, 1 - CHANCE_ERRORS**2 / np.maximum(errors, 1e-9))
    return proven * np.log((together + PRIOR_ACCOUNTS) / (expected + PRIOR_ACCOUNTS))


def feature_recommendations(usage: DataFrame, subs: DataFrame, as_of: dt.date | None = None) -> Recommendations:
    """Up to five features for every account that used one by ``as_of``, likeliest first.

    ``features`` has the columns ``account_id``, ``rank`` (from 1) and
    ``feature_name``: features that other accounts used by then and this one
    did not. ``as_of`` is 60 days before the latest usage unless given; later
    usage only judges the result. ``hit_rate`` is the share of accounts with a
    newly adopted feature afterwards that adopted a recommended one, and
    ``popular_hit_rate`` what the most used features would have reached (both
    NULL without such accounts).

    A feature's score is the logarithm of its popularity plus what each used
    feature adds (naive Bayes). The driver and the tasks hold counts for pairs
    of features, whose number follows from the product's catalogue and not from
    the amount of usage.
    """
    as_of = F.lit(as_of) if as_of else F.date_sub(usage.agg(F.max("usage_date")).scalar(), JUDGED_DAYS)
    uses = stored(first_uses(usage, subs).withColumn("known", F.col("first_used") <= as_of), "first-uses")
    known = uses.where("known")
    catalogue = known.groupBy("feature_name").count().orderBy(F.desc("count"), "feature_name").toPandas()
    names, users = catalogue["feature_name"].to_numpy(), catalogue["count"].to_numpy(dtype=float)
    numbered = usage.sparkSession.createDataFrame(
        [(name, i) for i, name in enumerate(names.tolist())], "feature_name string, feature int"
    )
    new = F.collect_list(F.when(~F.col("known"), F.col("feature")))
    accounts = stored(
        uses.join(F.broadcast(numbered), "feature_name")
        .groupBy("account_id")
        .agg(F.collect_list(F.when(F.col("known"), F.col("feature"))).alias("features"), new.alias("adopted"))
        .where(F.size("features") > 0),
        "account-features",
    )
    pairs = (
        accounts.select("features")
        .mapInPandas(pair_counts, "index_a int, index_b int, accounts long")
        .groupBy("index_a", "index_b")
        .agg(F.sum("accounts").alias("accounts"))
        .toPandas()
    )
    together = np.zeros((len(names), len(names)))
    together[pairs["index_a"], pairs["index_b"]] = together[pairs["index_b"], pairs["index_a"]] = pairs["accounts"]
    popularity, change = np.log(users), adoption_scores(users, together)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            used = indicator(batch["features"], len(names))
            for column, scores in (("recommended", popularity + used @ change), ("popular", np.tile(popularity, (len(batch), 1)))):
                scores[used > 0] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :FEATURES]
                left = len(names) - used.sum(axis=1).astype(int)
                batch[column] = [row[:n].tolist() for row, n in zip(order, left)]
            yield batch[["account_id", "adopted", "recommended", "popular"]]

    chosen = stored(
        accounts.mapInPandas(best, "account_id long, adopted array<int>, recommended array<int>, popular array<int>"),
        "recommended-features",
    )
    hits = chosen.where(F.size("adopted") > 0).agg(
        *(F.avg(F.arrays_overlap("adopted", column).cast("double")) for column in ("recommended", "popular"))
    )
    features = (
        chosen.select("account_id", F.posexplode("recommended").alias("position", "feature"))
        .join(F.broadcast(numbered), "feature")
        .select("account_id", (F.col("position") + 1).alias("rank"), "feature_name")
    )
    return Recommendations(features, *hits.first())
