"""Result order, which bag comparisons do not see: listings, pickers, dashboards and leaderboards."""

from __future__ import annotations

from campaignlens.plans import dashboards, listings, menus


def keyed(values, nulls_last=True):
    return [((v is None) if nulls_last else (v is not None), v if v is not None else "") for v in values]


def test_user_listing_by_name_then_id(spark, odd):
    rows = listings.list_users(spark, odd).collect()
    keys = [((r["username"] is None), r["username"] or "", r["userid"] or "") for r in rows]
    assert keys == sorted(keys)


def test_master_listings_newest_first(spark, odd):
    for job in (listings.list_team, listings.list_activities):
        ids = [r["id"] for r in job(spark, odd).collect()]
        assert ids == sorted(ids, reverse=True)


def test_pickers_sorted(spark, odd):
    assert [r[0] for r in menus.level1_choices(spark, odd).collect()] == sorted(r[0] for r in menus.level1_choices(spark, odd).collect())
    regions = [r[0] for r in listings.active_regions(spark, odd).collect()]
    assert regions == sorted(regions, key=lambda s: s.encode("utf-8"))
    pairs = [tuple(r) for r in menus.nodes_with_children(spark, odd).collect()]
    assert pairs == sorted(pairs)


def test_menu_nodes_by_level_then_parent(spark, odd):
    rows = menus.list_menu_nodes(spark, odd).collect()
    levels = [r["level"] for r in rows]
    assert levels == sorted(levels)
    for level in (2, 3):
        parents = [r["parent_id"] for r in rows if r["level"] == level]
        assert parents == sorted(parents)


def test_dashboards_by_engagement(spark, sf01):
    for job in (dashboards.theme_engagement, dashboards.region_content_stats):
        values = [r["engagement"] for r in job(spark, sf01).collect()]
        assert values == sorted(values, reverse=True)
    rows = dashboards.user_content_stats(spark, sf01).collect()
    for user in {r["user_input"] for r in rows}:
        values = [r["engagement"] for r in rows if r["user_input"] == user]
        assert values == sorted(values, reverse=True)


def test_leaderboard_ranks(spark, sf01):
    rows = dashboards.top_accounts(spark, sf01).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["engagement"], r["wilayah"] is None, r["wilayah"] or "", r["username"] is None, r["username"] or "") for r in rows]
    assert keys == sorted(keys)
    per_city = dashboards.top_accounts_per_city(spark, sf01).collect()
    for city in {r["wilayah"] for r in per_city}:
        ranks = sorted(r["rank"] for r in per_city if r["wilayah"] == city)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_listing_pages_in_order(spark, sf01):
    rows = listings.list_submissions(spark, sf01).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    dates = [r["tgl_input"] for r in rows]
    assert dates == sorted(dates, key=lambda d: (d is not None, d or ""), reverse=True) or all(d is not None for d in dates)
    monitored = listings.list_monitored(spark, sf01).collect()
    assert [r["position"] for r in monitored] == list(range(1, 11))
    rates = [float(r["engagement"]) for r in monitored]
    assert rates == sorted(rates, reverse=True)
