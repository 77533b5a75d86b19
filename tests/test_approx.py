"""Approximate reports against exact counts and ranks computed by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import pytest

from campaignlens.plans import dashboards

from .conftest import data_root, duck_views


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_distinct_accounts_within_bounds(spark, tables):
    location = os.path.join(data_root(), tables)
    exact = dict(
        ((m, t), (a, p))
        for m, t, a, p in duck_views(location).execute(
            "SELECT date_trunc('month', tgl_input)::DATE, coalesce(tema, '0'), count(DISTINCT username), count(*) "
            "FROM monitoring_link WHERE tgl_input IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {(r["month"], r["tema"]): (r["accounts"], r["posts"]) for r in dashboards.approx_distinct_accounts(spark, location).collect()}
    assert set(got) == set(exact)
    for key, (accounts, posts) in got.items():
        want_accounts, want_posts = exact[key]
        assert posts == want_posts
        if want_accounts <= 100:
            assert accounts == want_accounts
        else:
            assert abs(accounts - want_accounts) <= 0.05 * want_accounts


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_engagement_quantiles_are_stored_values_near_their_ranks(spark, tables):
    location = os.path.join(data_root(), tables)
    rows = duck_views(location).execute(
        "SELECT coalesce(tema, '0'), CAST(engagement AS DECIMAL(38,10)) FROM monitoring_link WHERE engagement IS NOT NULL"
    ).fetchall()
    values: dict[str, list[float]] = {}
    for tema, e in rows:
        values.setdefault(tema, []).append(float(e))
    got = {r["tema"]: r for r in dashboards.approx_engagement_quantiles(spark, location).collect()}
    assert set(got) == set(values)
    for tema, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[tema]
        assert row["n"] == n and row["p50"] <= row["p90"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, f"{v} is not a stored value of {tema}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_accounts_small_exact_and_large_close(spark):
    import datetime

    from campaignlens.operators import reports

    day = datetime.date(2024, 3, 1)
    rows = [(i, "small", day, f"acct{i % 100}") for i in range(300)] + [(i, "large", day, f"acct{i}") for i in range(20000)]
    rows.append((0, "small", day, None))
    posts = spark.createDataFrame(rows, "id bigint, tema string, tgl_input date, username string")
    got = {r["tema"]: r for r in reports.approx_distinct_accounts(posts).collect()}
    assert got["small"]["accounts"] == 100 and got["small"]["posts"] == 301
    assert abs(got["large"]["accounts"] - 20000) <= 0.05 * 20000
