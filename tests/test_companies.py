"""Accounts of one company against a comparison of all pairs of names."""

from __future__ import annotations

import random

import pytest

from churnscope import jobs
from churnscope.plans.companies import account_name_matches
from churnscope.sources.tables import load_table
from tests.conftest import data_dir


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def check(found, names: dict[int, str | None]) -> int:
    """Compare ``found`` with all pairs of ``names``; returns the number of matching pairs with different names."""
    company = {row.account_id: row.company_id for row in found}
    assert company.keys() == names.keys()
    members: dict[int, set[int]] = {}
    for account, of in company.items():
        members.setdefault(of, set()).add(account)
    assert all(of == min(accounts) for of, accounts in members.items())
    assert all(row.company_accounts == len(members[row.company_id]) for row in found)
    clean = {account: " ".join((name or "").lower().split()) for account, name in names.items()}
    links: dict[int, set[int]] = {account: set() for account in names}
    pairs = missed = 0
    ids = sorted(names)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = clean[a], clean[b]
            longer = max(len(x), len(y))
            if not x or not y or 10 * abs(len(x) - len(y)) > longer or (x != y and 10 * edit_distance(x, y) > longer):
                continue
            links[a].add(b)
            links[b].add(a)
            assert x != y or company[a] == company[b]
            pairs += x != y
            missed += company[a] != company[b]
    assert missed <= -(-pairs // 10)
    for of, accounts in members.items():
        reached, waiting = {of}, [of]
        while waiting:
            new = links[waiting.pop()] - reached
            reached |= new
            waiting += new
        assert accounts <= reached
    return pairs


@pytest.mark.parametrize("longest", [18, 30, 120])
def test_misspelt_names_are_one_company(spark, longest):
    """Made-up names with up to a tenth of their characters changed."""
    rng = random.Random(longest)
    names: dict[int, str | None] = {}
    for company in range(60):
        name = "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(9, longest + 1))) + "x"
        for _ in range(3):
            text = list(name)
            for _ in range(rng.randrange(len(name) // 10 + 1)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = rng.choice(["", "é", "z"])
            names[len(names) * 7 % 1009] = "".join(text).upper() if rng.random() < 0.2 else f" {''.join(text)}\t"
    names |= {2001: "", 2002: " \n", 2003: None, 2004: "a", 2005: "A ", 2006: "b"}
    accounts = spark.createDataFrame(list(names.items()), "account_id long, account_name string")
    assert check(account_name_matches(accounts).collect(), names) > 50


def test_stored_accounts(spark):
    names = {row.account_id: row.account_name for row in load_table(spark, data_dir("odd"), "accounts").collect()}
    check(jobs.account_name_matches(spark, data_dir("odd")).collect(), names)
