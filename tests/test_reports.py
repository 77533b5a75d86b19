"""Report semantics on small tables built by the tests, including odd rows."""

from __future__ import annotations

import datetime

from campaignlens.operators import listings, reports

MARCH = datetime.date(2024, 3, 5)
POST_DDL = (
    "id bigint, medsos string, tema string, tgl_input date, user_input string, link string, username string, "
    "title string, view string, liked string, comment string, share string, saved string, engagement string, "
    "video_id string"
)
USER_DDL = "userid string, kota string, roleid string"


def post(i, tema, user, eng, view="10", date=MARCH, link="l", username="acct"):
    return (i, "TikTok", tema, date, user, link, username, "t", view, "1", None, "0", None, eng, None)


def test_theme_mean_is_exact_and_counts_user_rows(spark):
    posts = spark.createDataFrame(
        [
            post(1, "A", "u1", "1.00"),
            post(2, "A", "u1", "1.01"),
            post(3, "A", "u9", None),
            post(4, None, "u2", "3.333"),
            post(5, "A", "u1", "9.99", date=datetime.date(2024, 4, 1)),
            post(6, "A", "u1", "9.99", date=None),
        ],
        POST_DDL,
    )
    users = spark.createDataFrame([("u1", "X", "02"), ("u2", "Y", "02"), ("u2", "Z", "02")], USER_DDL)
    got = {r["tema"]: r for r in reports.theme_engagement(posts, users, "u0", "01", 2024, 3).collect()}
    assert got["A"]["engagement"] == 1.01 and got["A"]["total_content"] == 3
    # u2 has two user rows, so its post counts twice
    assert got["0"]["engagement"] == 3.33 and got["0"]["total_content"] == 2


def test_theme_scope_for_creators(spark):
    posts = spark.createDataFrame([post(1, "A", "u1", "2"), post(2, "A", "u2", "4")], POST_DDL)
    users = spark.createDataFrame([("u1", "X", "02")], USER_DDL)
    got = reports.theme_engagement(posts, users, "u1", "2", 2024, 3).collect()
    assert [(r["tema"], r["engagement"], r["total_content"]) for r in got] == [("A", 2.0, 1)]


def test_overview_is_one_row_of_zeros_on_an_empty_month(spark):
    posts = spark.createDataFrame([post(1, "A", "u1", "2")], POST_DDL)
    users = spark.createDataFrame([("u1", "X", "02")], USER_DDL)
    row = reports.campaign_overview(posts, users, "u0", "01", 2023, 1).collect()
    assert len(row) == 1 and tuple(row[0]) == (0, 0, 0, 0, 0, 0, 0.0)


def test_overview_totals_equal_region_totals(spark, sf01):
    from campaignlens.sources.tables import Tables

    t = Tables(spark, sf01)
    total = reports.campaign_overview(t["monitoring_link"], t["app_user"], "u0", "01", 2024, 3).first()
    regions = reports.region_content_stats(t["monitoring_link"], t["app_user"], "u0", "01", 2024, 3).collect()
    assert sum(r["total_konten"] for r in regions) == total["total_konten"]
    assert sum(r["total_view"] for r in regions) == total["total_view"]


def test_task_progress_percentages(spark):
    subs = spark.createDataFrame(
        [(i, "TikTok", None, f"l{i}", u, MARCH, None, None) for i, u in enumerate(["b"] * 3 + ["c"] * 7 + ["d"] * 8 + ["zz"])],
        "id bigint, medsos string, tema string, link string, user_input string, tgl_input date, "
        "user_update string, tgl_update date",
    )
    users = spark.createDataFrame([("a", None, "02"), ("b", None, "02"), ("c", None, "02"), ("d", None, "02"), ("d", "X", "02")], USER_DDL)
    got = {r["userid"]: r for r in reports.task_progress(subs, users, 2024, 3).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert [got[u]["percentage"] for u in "abcd"] == [0.0, 42.86, 100.0, 114.29]
    assert [got[u]["is_completed"] for u in "abcd"] == [False, False, True, True]


def test_monitoring_order_ranks_null_engagement_as_zero(spark):
    posts = spark.createDataFrame(
        [post(1, "A", "u1", "9.5"), post(2, "A", "u1", "10.2"), post(3, "A", "u1", None)], POST_DDL
    )
    users = spark.createDataFrame([("u1", "X", "02")], USER_DDL)
    got = listings.list_monitored(posts, users, "u0", "01").collect()
    assert [r["engagement"] for r in got] == ["10.2", "9.5", "0"]
    assert [r["position"] for r in got] == [1, 2, 3]


def test_pages_are_disjoint_and_add_up(spark, sf01):
    from campaignlens.sources.tables import Tables

    t = Tables(spark, sf01)
    subs, users = t["inputan_link"], t["app_user"]
    total = listings.submission_page_count(subs, users, "u0", "01", per_page=97).first()
    seen = []
    for page in range(1, total["total_pages"] + 1):
        seen += [r["id"] for r in listings.list_submissions(subs, users, "u0", "01", page=page, per_page=97).collect()]
    assert len(seen) == len(set(seen)) == total["total_data"]


def test_page_counts_edges(spark):
    for n, pages in ((0, 0), (30, 1), (31, 2)):
        df = spark.createDataFrame([(n,)], "n bigint")
        assert listings.page_counts(df, 30).first()["total_pages"] == pages


def test_top_accounts_plan_has_no_python(spark, sf01):
    from campaignlens.sources.tables import Tables

    t = Tables(spark, sf01)
    df = reports.top_accounts(t["monitoring_link"], t["app_user"], 2024, 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert df.count() == 10


def test_scope_policies(spark):
    from campaignlens.operators.access import scope_dashboard_own, scope_listing

    posts = spark.createDataFrame([post(1, "A", "u1", "1"), post(2, "A", "u2", "1"), post(3, "A", "u3", "1")], POST_DDL)
    users = spark.createDataFrame(
        [("u1", "X", "03"), ("u2", "X", "02"), ("u2", "Y", "02"), ("u3", "x", "02"), ("c0", None, "03")], USER_DDL
    )
    ids = lambda df: sorted(r["id"] for r in df.collect())
    assert ids(scope_listing(posts, users, "u0", "01")) == [1, 2, 3]
    assert ids(scope_listing(posts, users, "u2", "02")) == [2]
    # Same city, exact case: u3's 'x' is another city.
    assert ids(scope_listing(posts, users, "u1", "03")) == [1, 2]
    assert ids(scope_listing(posts, users, "c0", "03")) == []
    assert ids(scope_listing(posts, users, "u9", "99")) == [1, 2, 3]
    assert ids(scope_listing(posts, users, "u9", "99", strict=True)) == []
    assert ids(scope_dashboard_own(posts, "u2", "2")) == [2]
    assert ids(scope_dashboard_own(posts, "u2", "1")) == [1, 2, 3]


def test_month_defaults_from_as_of():
    from campaignlens.functions.columns import month_bounds, month_of

    assert month_of(datetime.date(2026, 1, 5)) == (2026, 1)
    assert month_of(datetime.date(2026, 1, 5), month=3) == (2026, 3)
    assert month_bounds(2024, 12) == (datetime.date(2024, 12, 1), datetime.date(2025, 1, 1))


def test_photo_name_check(spark):
    from campaignlens.operators.quality import photo_name_check

    good = ["0123456789abcdef0123456789abcdef.png", "12345678-1234-1234-1234-123456789abc_foto saya.JPG"]
    bad = ["foto.jpg", "0123456789abcdef0123456789abcdef.pdf", "", "../etc/passwd"]
    team = spark.createDataFrame(
        [(i, name) for i, name in enumerate(good + bad + [None])], "id bigint, file string"
    )
    activities = spark.createDataFrame(
        [(1, good[0], bad[0], None), (2, None, None, good[1])], "id bigint, file1 string, file2 string, file3 string"
    )
    got = sorted((r["table_name"], r["id"], r["column"], r["file_name"]) for r in photo_name_check(team, activities).collect())
    want = sorted([("team", i + len(good), "file", name) for i, name in enumerate(bad)] + [("kegiatan", 1, "file2", bad[0])])
    assert got == want
