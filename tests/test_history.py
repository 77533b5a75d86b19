"""Bursts, view shifts, drill-down and the refreshed mart: planted cases and what must stay untouched."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import pytest

from campaignlens.operators import reports
from campaignlens.plans import dashboards, refresh
from campaignlens.sources.tables import read_table

DAY = datetime.date(2024, 3, 1)


def test_places_equal_the_sum_of_their_parts(spark, sf001):
    rows = reports.region_drilldown(read_table(spark, "monitoring_link", sf001), read_table(spark, "app_user", sf001)).collect()
    places = [row.asDict() for row in rows]
    totals = ("total_konten", *reports.TOTALS)
    for level in range(4):
        above, parts = Counter(), Counter()
        for row in places:
            if row["level"] in (level, level + 1):
                place = (row["month"], *(row[name] for name in reports.PLACES[:level]))
                (above if row["level"] == level else parts).update({(place, total): row[total] for total in totals})
        assert above == parts and above


def rows_by_id(frame) -> dict:
    return {row["id"]: row for row in frame.collect()}


def test_refreshed_mart_equals_a_new_one(spark, sf01, tmp_path):
    run = str(tmp_path / "run")
    report = {row["month"]: row for row in refresh.refresh_post_mart(spark, sf01, run=run).collect()}
    for name in ("monitoring_link", "app_user"):
        os.symlink(os.path.join(sf01, f"{name}.parquet"), f"{run}/{name}.parquet")
    before, after = (dashboards.post_mart(spark, location) for location in (sf01, run))
    stored = rows_by_id(spark.read.parquet(f"{run}/post_mart").select(*after.columns))
    assert stored == rows_by_id(after)
    before = rows_by_id(before)
    changed = Counter(row["month"] for i, row in stored.items() if before.get(i) != row)
    assert {month: row["submissions"] for month, row in report.items()} == Counter(row["month"] for row in stored.values())
    assert {month: row["changed"] for month, row in report.items() if row["rewritten"]} == changed


def test_other_months_keep_their_files(spark, sf001, tmp_path):
    tables, run = tmp_path / "tables", str(tmp_path / "run")
    tables.mkdir()
    for name in ("inputan_link", "monitoring_link", "app_user"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tables / f"{name}.parquet")
    edited, respelled = read_table(spark, "inputan_link", sf001).where(
        "medsos <> '' AND tema <> '' AND link <> '' AND tgl_input IS NOT NULL"
    ).orderBy("tgl_input").dropDuplicates(["link"]).orderBy("tgl_input").limit(200).collect()[::199]
    # Made-up requests: one changes a theme, one only its spelling, one adds a link.
    requests = [
        (1, "ana", edited["id"], edited["medsos"], "Another theme", edited["link"]),
        (2, "ana", respelled["id"], respelled["medsos"], f" {respelled['tema'].lower()} ", respelled["link"]),
        (3, "ana", None, "TikTok", None, "https://example.org/video/1"),
    ]
    batch = spark.createDataFrame(requests, "seq bigint, actor string, id bigint, medsos string, tema string, link string")
    batch.selectExpr("*", "timestamp_ntz'2026-01-05 08:00:00' AS received_at").write.parquet(str(tables / "submission_batch.parquet"))
    report = refresh.refresh_post_mart(spark, str(tables), run=run).collect()
    months = {edited["tgl_input"].replace(day=1), datetime.date(2026, 1, 1)}
    assert {row["month"] for row in report if row["rewritten"]} == months
    # A file's name tells which write it comes from.
    writes = {
        folder.split("=")[1]: {file.split("-", 2)[2].split(".")[0] for file in os.listdir(f"{run}/post_mart/{folder}") if file[0] == "p"}
        for folder in os.listdir(f"{run}/post_mart") if "=" in folder
    }
    anew = set.union(*(writes.pop(str(month)) for month in months))
    assert len(writes) > 5 and len(anew) == 1 and len(set.union(*writes.values())) == 1
    assert anew.isdisjoint(set.union(*writes.values()))
