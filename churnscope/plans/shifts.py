"""When a feature's share of all usage shifted for good, as after a release or a redesign."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.sources.sinks import stored

#: A further run of weeks has to lower the error by so many times the noise, times the logarithm of the number of weeks.
PENALTY = 3


def weekly_usage(usage: DataFrame) -> DataFrame:
    """``feature_name`` (lower case, without white space around it; NULL left out), ``week`` (its Monday) and ``used``."""
    name = F.lower(F.btrim("feature_name", F.lit(" \t\n\r")))
    logs = usage.dropDuplicates(["usage_id"]).where("feature_name IS NOT NULL")
    week = F.trunc("usage_date", "week").alias("week")
    return logs.groupBy(name.alias("feature_name"), week).agg(F.sum("usage_count").alias("used"))


def best_cut(used: np.ndarray, total: np.ndarray) -> list[int]:
    """Where the runs of weeks begin that explain a feature's share of usage best; of equally good cuts the one with fewest runs.

    ``used`` and ``total`` are the weekly usage of the feature and of all
    features. The error of a run is the squared distance of its weeks' shares
    from its overall share, weighted by their usage; every run costs a penalty
    that grows with the week-to-week noise. The best cut of all weeks follows
    from the best cuts of fewer weeks, so every cut is considered.
    """
    n = len(total)
    share = used / total
    noise = np.mean(np.diff(share) ** 2 / (1 / total[1:] + 1 / total[:-1])) if n > 1 else 0.0
    cost = PENALTY * noise * np.log(n)
    sums = np.array([np.concatenate([[0], np.cumsum(x)]) for x in (total, used, used * share)], dtype=float)
    best = [(0.0, 0)]
    previous = []
    for end in range(1, n + 1):
        all_used, own, squares = sums[:, end : end + 1] - sums[:, :end]
        error = np.maximum(squares - own**2 / all_used, 0)
        options = [(round(value + extra + cost, 9), runs + 1, at) for at, ((value, runs), extra) in enumerate(zip(best, error.tolist()))]
        value, runs, at = min(options)
        best.append((value, runs))
        previous.append(at)
    begins = []
    while n:
        n = previous[n - 1]
        begins.append(n)
    return begins[::-1]


def usage_change_points(usage: DataFrame) -> DataFrame:
    """The runs of weeks over which each feature kept its share of all usage; every run after the first marks a shift.

    Columns: ``feature_name``, ``first_week`` and ``last_week`` (Mondays) and
    ``share_pct``. Weeks without any usage are left out. Logs are summed per
    week first; one feature's weeks, some fifty a year, are then cut in one task.
    """
    weekly = stored(weekly_usage(usage), "weekly-usage")
    totals = weekly.groupBy("week").agg(F.sum("used").alias("total")).where("total > 0")
    totals = totals.orderBy("week").toPandas().set_index("week")["total"]  # one number a week
    weeks, total = totals.index.to_series(), totals.to_numpy(dtype=float)

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        used = rows.set_index("week")["used"].reindex(weeks.index, fill_value=0).to_numpy(dtype=float)
        begins = best_cut(used, total)
        ends = [*begins[1:], len(total)]
        return pd.DataFrame(
            {
                "feature_name": rows["feature_name"][0],
                "first_week": weeks.iloc[begins].to_numpy(),
                "last_week": weeks.iloc[[end - 1 for end in ends]].to_numpy(),
                "share_pct": [100 * used[a:b].sum() / total[a:b].sum() for a, b in zip(begins, ends)],
            }
        )

    return weekly.groupBy("feature_name").applyInPandas(runs, "feature_name string, first_week date, last_week date, share_pct double")
