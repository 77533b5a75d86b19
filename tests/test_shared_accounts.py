"""Accounts that themes share: estimates within their stated error, exact for few accounts."""

from __future__ import annotations

import random

from campaignlens.operators import reports


def test_estimates_and_exact_numbers(spark):
    draw = random.Random(2)
    accounts = {"A": set(range(60_000)), "B": set(range(40_000, 90_000)), "C": {1, 2, 3}, "D": {3, 4}, "E": set(range(200_000, 200_050))}
    rows = [(theme.lower() + " ", f"User{i}") for theme, members in accounts.items() for i in members]
    rows += draw.choices(rows, k=5_000) + [("c", "USER1"), (None, "user1"), ("C", None)]
    posts = spark.createDataFrame(rows, "tema string, username string")
    found = {(row["theme_a"], row["theme_b"]): row for row in reports.theme_shared_accounts(posts).collect()}
    assert set(found) == {(a, b) for a in accounts for b in accounts if a < b}
    for (a, b), row in found.items():
        either = len(accounts[a] | accounts[b])
        allowed = 0.05 if either > 100 else 0
        assert abs(row["accounts_a"] - len(accounts[a])) <= allowed * len(accounts[a])
        assert abs(row["accounts_b"] - len(accounts[b])) <= allowed * len(accounts[b])
        assert abs(row["shared"] - len(accounts[a] & accounts[b])) <= allowed * either
        assert 0 <= row["shared"] <= min(row["accounts_a"], row["accounts_b"])
