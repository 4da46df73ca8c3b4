"""Approximate counts and quantiles against exact ones computed in DuckDB."""

import pytest

from churnscope import jobs
from tests.compare import duckdb_over
from tests.conftest import data_dir

DATA_SETS = ("sf0.01", "odd")


def within(estimate, exact, rel):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_approx_feature_reach(spark, data_set):
    con = duckdb_over(data_dir(data_set))
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute(
            """
            SELECT u.feature_name, count(DISTINCT u.subscription_id), count(DISTINCT s.account_id)
            FROM feature_usage u
            LEFT JOIN subscriptions s ON s.subscription_id = u.subscription_id AND s.is_trial = 0
            GROUP BY u.feature_name
            """
        ).fetchall()
    }
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_feature_reach(spark, data_dir(data_set)).collect()}
    assert set(got) == set(exact)
    for name, (subs, accounts) in got.items():
        assert within(subs, exact[name][0], 0.05), name
        assert within(accounts, exact[name][1], 0.05), name


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_approx_active_accounts_by_month(spark, data_set):
    con = duckdb_over(data_dir(data_set))
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute(
            """
            SELECT strftime(start_date, '%Y-%m'), count(DISTINCT account_id), CAST(sum(mrr_amount) AS DOUBLE)
            FROM subscriptions WHERE is_trial = 0 GROUP BY 1
            """
        ).fetchall()
    }
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_active_accounts_by_month(spark, data_dir(data_set)).collect()}
    assert set(got) == set(exact)
    for month, (accounts, mrr) in got.items():
        assert within(accounts, exact[month][0], 0.05), month
        assert mrr == pytest.approx(exact[month][1]) if exact[month][1] is not None else mrr is None


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_days_to_convert_quantiles_within_rank_error(spark, data_set):
    con = duckdb_over(data_dir(data_set))
    diffs = sorted(
        r[0]
        for r in con.execute(
            """
            WITH t AS (SELECT DISTINCT account_id, start_date FROM subscriptions
                       WHERE is_trial = 1 AND account_id IS NOT NULL AND start_date IS NOT NULL)
            SELECT min(p.start_date) - t.start_date
            FROM t JOIN subscriptions p
              ON p.account_id = t.account_id AND p.is_trial = 0 AND p.start_date > t.start_date
            GROUP BY t.account_id, t.start_date
            """
        ).fetchall()
    )
    n = len(diffs)
    rows = jobs.days_to_convert_quantiles_approx(spark, data_dir(data_set)).collect()
    assert [r.percentile for r in rows] == [50.0, 75.0, 90.0, 99.0]
    for r in rows:
        q = r.percentile / 100
        ranks = [i + 1 for i, d in enumerate(diffs) if d == r.days]
        assert ranks, r
        assert any(abs(rank - q * n) <= 0.01 * n for rank in ranks), r
