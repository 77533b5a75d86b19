"""Menu trees, duplicate clusters against a brute-force union-find, and stream-equals-batch runs."""

from __future__ import annotations


from campaignlens.functions.columns import link_key, video_id
from campaignlens.operators import graph, hierarchy
from campaignlens.plans import changes, dashboards
from campaignlens.sources.tables import read_table
from campaignlens.streaming import intake, monitoring, themes

from .conftest import as_bag


def menus(spark):
    roles = spark.createDataFrame([("01", "Admin"), ("02", "Kreator")], "roleid string, rolename string")
    l1 = spark.createDataFrame([(1, "M1", "One", None, "/1")], "id bigint, menu_id string, menu_name string, icon string, redirect_to string")
    l2 = spark.createDataFrame([(10, "M1", "M1S1", "Sub", "dot", "/1/1")], "id bigint, menu_id string, sub_menu_id string, sub_menu_name string, icon string, redirect_to string")
    l3 = spark.createDataFrame([(100, "M1S1", "M1S1T1", "Leaf", "leaf", "/1/1/1")], "id bigint, sub_menu_id string, sub_sub_menu_id string, sub_sub_menu_name string, icon string, redirect_to string")
    grants = spark.createDataFrame([("02", "M1S1"), ("01", "M1"), ("01", "M1"), ("01", "M1S1")], "roleid string, menu_id string")
    return roles, l1, l2, l3, grants


def test_granted_tree_needs_granted_ancestors(spark):
    got = {r["roleid"]: r["menus"] for r in hierarchy.granted_tree(*menus(spark)).collect()}
    assert got["02"] == []
    assert len(got["01"]) == 2
    assert got["01"][0]["subMenu"][0]["title"] == "Sub" and got["01"][0]["subMenu"][0]["subMenu"] is None


def test_permission_tree_checks_without_ancestors(spark):
    got = {r["roleid"]: r["tree"] for r in hierarchy.permission_tree(*menus(spark)).collect()}
    top = got["02"][0]
    assert top["checked"] is False
    assert top["children"][0]["checked"] is True and top["children"][0]["children"][0]["checked"] is False
    assert len(got["01"]) == 2


def brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, key, vid in rows:
        find(("id", i))
        for k in (("L", key), ("V", vid)):
            if k[1] is not None:
                parent[find(("id", i))] = find(k)
    groups = {}
    for i, _, _ in rows:
        groups.setdefault(find(("id", i)), []).append(i)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            out += [(i, min(members), len(members)) for i in members]
    return sorted(out)


def test_clusters_match_union_find(spark, sf01):
    subs = read_table(spark, "inputan_link", sf01)
    rows = subs.select("id", link_key("link").alias("k"), video_id("link").alias("v")).collect()
    got = sorted(tuple(r) for r in graph.duplicate_video_clusters(subs).collect())
    assert got == brute_force_clusters([tuple(r) for r in rows])


def test_streamed_intake_equals_batch(spark, sf01):
    streamed = intake.stream_append_submissions(spark, sf01)
    batch = changes.append_submissions(spark, sf01)
    strip = lambda df: df.drop("id")
    assert as_bag(strip(streamed).collect()) == as_bag(strip(batch).collect())


def test_streamed_capture_upsert_equals_batch(spark, sf01):
    streamed = monitoring.stream_capture_to_monitoring(spark, sf01)
    batch = changes.capture_to_monitoring(spark, sf01)
    assert as_bag(streamed.collect()) == as_bag(batch.collect())


def test_streamed_theme_trend_equals_batch(spark, sf01):
    streamed = themes.stream_theme_engagement(spark, sf01)
    batch = dashboards.monthly_theme_trend(spark, sf01)
    assert as_bag(streamed.collect()) == as_bag(batch.collect())


def test_every_report_runs_on_odd_rows(spark, odd):
    for job in (dashboards.theme_engagement, dashboards.top_accounts, dashboards.monthly_task_progress,
                dashboards.coordinator_overview, dashboards.city_monthly_overview):
        assert job(spark, odd).count() >= 0


def test_clusters_on_a_long_chain(spark):
    # A chain of 60 submissions: each link and its upper-case variant share a link key, and the variant's
    # only video id (after "v/") is the next link's. Odd rows without any key stay out of every cluster.
    rows = []
    for k in range(1, 31):
        rows.append((2 * k - 1, f"https://h{k}.example/p/video/{k}?q=v/{k + 1}"))
        rows.append((2 * k, f" HTTPS://H{k}.EXAMPLE/P/VIDEO/{k}?Q=v/{k + 1} "))
    rows += [(100, None), (101, "no key here")]
    subs = spark.createDataFrame(rows, "id bigint, link string")
    keyed = subs.select("id", link_key("link").alias("k"), video_id("link").alias("v")).collect()
    got = sorted(tuple(r) for r in graph.duplicate_video_clusters(subs).collect())
    assert got == brute_force_clusters([tuple(r) for r in keyed])
    assert {(r[1], r[2]) for r in got} == {(1, 60)}


def test_code_lists_show_clean_names(spark):
    rows = [("desa", "d1", " Suka Maju ", None), ("desa", "d2", "cibiru", "k1"), ("kota", "k9", None, "p1")]
    entries = spark.createDataFrame(rows, "list_name string, param_value string, nama_value string, join_value string")
    assert [tuple(row) for row in hierarchy.code_lists(entries).collect()] == [
        ("desa", "d2", "CIBIRU", "k1"), ("desa", "d1", "SUKA MAJU", None), ("kota", "k9", None, "p1")
    ]
