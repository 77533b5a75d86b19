"""Hand-worked cases for the shared expressions: rates, levels, formatting, video ids, rounding."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from campaignlens.functions.columns import like_pattern, link_key, mean_as_double, round_2, strip_non_ascii, video_id, zfill2
from campaignlens.functions.engagement import format_count, level_of, rate, raw_rate


def test_engagement_rate_and_level(spark):
    cases = [
        (100, 10, 1, 11.0, "VIRAL"),
        (100000, 10004, 0, 10.0, "VIRAL"),
        (100, 10, None, 10.0, "BAGUS"),
        (100, 5, 0, 5.0, "NORMAL"),
        (100, 2, 0, 2.0, "RENDAH"),
        (800, 1, 0, 0.12, "RENDAH"),
        (100, 0, 0, 0.0, "RENDAH"),
        (0, 5, 1, None, None),
        (100, None, 3, None, None),
        (None, 5, 3, None, None),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "v bigint, l bigint, c bigint")
    v, l, c = F.col("v"), F.col("l"), F.col("c")
    rows = df.select(rate(v, l, c).alias("r"), level_of(raw_rate(v, l, c)).alias("lv")).collect()
    for (_, _, _, want_rate, want_level), row in zip(cases, rows):
        assert row["r"] == want_rate
        if want_level is None:
            assert row["lv"] is None
        else:
            assert row["lv"].startswith(want_level)


def test_counter_formatting(spark):
    values = [None, 999, 1000, 1250, 999999, 1000000, 2500000000, -5000]
    want = ["N/A", "999", "1.0K", "1.2K", "1000.0K", "1.0M", "2500.0M", "-5,000"]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r[0] for r in df.select(format_count(F.col("n"))).collect()]
    assert got == want


def test_round_2_matches_python_round(spark):
    values = [0.125, 2.675, 1.005, 42.857142857142854, 114.28571428571428, 0.0, 1e20, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_2(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]


def test_video_id(spark):
    links = ["/@a.b/video/123?x=1", "/v/456.html", "/nav/42", "/v/1/video/2", "/ZSabc/", None, "/VIDEO/9", "/video/١٢"]
    want = ["123", "456", "42", "2", None, None, None, "١٢"]
    df = spark.createDataFrame([(x,) for x in links], "l string")
    assert [r[0] for r in df.select(video_id("l")).collect()] == want


def test_title_strip_and_link_key(spark):
    df = spark.createDataFrame([("Café \U0001F600 ok", " HTTPS://V.EXAMPLE/a ")], "t string, l string")
    row = df.select(strip_non_ascii("t").alias("t"), link_key("l").alias("k")).first()
    assert row["t"] == "Caf  ok"
    assert row["k"] == "https://v.example/a"


def test_like_pattern_and_role_padding():
    assert like_pattern("a_b") == "%a_b%"
    assert like_pattern("A\\x") == "%ax%"
    assert like_pattern("50\\%") == "%50\\%%"
    assert zfill2("2") == "02" and zfill2("user") == "user" and zfill2(None) is None


def test_like_search_matches_wildcards(spark):
    df = spark.createDataFrame([("A_B",), ("axb",), ("ab",), (None,)], "u string")
    got = df.where(F.lower("u").like(like_pattern("a_b"))).collect()
    assert sorted(r[0] for r in got) == ["A_B", "axb"]


def test_month_range_is_pushed_to_the_scan(spark, sf01):
    from campaignlens.functions.columns import in_month
    from campaignlens.sources.tables import read_table

    df = read_table(spark, "monitoring_link", sf01).where(in_month("tgl_input", 2024, 3)).select("tema")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "tgl_input" in plan
    assert datetime.date(2024, 3, 1).isoformat() in plan


def test_tiny_means_keep_their_digits(spark):
    rows = [("0.00000001", 3, 0.00000001 / 3), ("-0.00000001", 3, -0.00000001 / 3), ("10", 3, 10 / 3), ("0", 3, 0.0), (None, 0, 0.0)]
    found = spark.createDataFrame(rows, "total string, n long, mean double").select(
        "mean", mean_as_double(F.col("total").cast("decimal(38,18)"), F.col("n")).alias("found")
    )
    assert all(row["found"] == row["mean"] for row in found.collect())
