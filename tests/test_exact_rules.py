"""Rules that only show on unusual rows: tiny values, null and repeated names, unreadable text, odd files."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from campaignlens.functions.columns import row_digest
from campaignlens.operators import quality, reports
from campaignlens.plans import changes, refresh
from campaignlens.plans import quality as quality_jobs
from campaignlens.session import new_run_dir
from campaignlens.sources.schemas import schema_of
from campaignlens.sources.sinks import read_high_water, write_state
from campaignlens.sources.tables import read_table, table_path

DAY = datetime.date(2024, 3, 5)


def posts(spark, *rows):
    """Measured posts from the given columns; the others are null."""
    defaults = {"tgl_input": DAY, "user_input": "u1", "link": "l"}
    schema = schema_of("monitoring_link")
    full = [defaults | {"id": i} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in full], schema)


def users(spark, *rows):
    """User rows as (userid, roleid, kota)."""
    schema = schema_of("app_user")
    named = [dict(zip(("userid", "roleid", "kota"), row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in named], schema)


def test_tiny_engagement_is_kept_and_finer_text_fails(spark):
    tiny = posts(spark, {"username": "a", "engagement": "0.00000000004"})
    row = reports.user_content_stats(tiny, 2024, 3).first()
    assert row["engagement"] == 4e-11
    finer = posts(spark, {"username": "a", "engagement": "0.0000000000000000001"})
    with pytest.raises(Exception, match="not an exact decimal"):
        reports.user_content_stats(finer, 2024, 3).collect()


def test_null_theme_stays_apart_from_theme_zero(spark):
    rows = posts(spark, {"tema": None, "engagement": "1"}, {"tema": "0", "engagement": "3"}, {"tema": "0", "engagement": "5"})
    one = users(spark, ("u1", "02", "X"))
    found = reports.theme_engagement(rows, one, "u1", "01", 2024, 3).collect()
    assert sorted(map(tuple, found)) == [("0", 1.0, 1), ("0", 4.0, 2)]


def test_submitter_with_two_user_rows_counts_twice(spark):
    rows = posts(spark, {"tema": "a", "engagement": "1"}, {"tema": "a", "engagement": "4", "user_input": "u2"})
    found = reports.theme_engagement(rows, users(spark, ("u1", "02", "X"), ("u1", "02", "X")), "u1", "01", 2024, 3).first()
    assert tuple(found) == ("a", 2.0, 3)


def test_empty_account_name_is_an_account(spark):
    rows = posts(spark, {"username": ""}, {"username": "a"}, {"username": "b"}, {"username": None}, {"username": "a"})
    assert reports.approx_distinct_accounts(rows).first()["accounts"] == 3


def test_counter_beyond_64_bits_is_invalid(spark):
    bad, good = quality.split_monitoring_values(posts(spark, {"view": "9" * 40}, {"view": "9223372036854775807"}))
    assert [tuple(row) for row in bad.collect()] == [(0, ["view"])]
    assert [row["id"] for row in good.collect()] == [1]


def test_unreadable_counter_fails_even_without_views(spark):
    with pytest.raises(Exception, match="not all integers"):
        quality.score_engagement(posts(spark, {"view": None, "liked": "1", "comment": "abc"})).collect()


def test_rows_that_differ_by_a_microsecond_differ(spark):
    times = [(datetime.datetime(2024, 1, 1, 0, 0, 0, i),) for i in (1, 2)]
    rows = spark.createDataFrame(times, "t timestamp_ntz")
    assert rows.select(row_digest(rows)).distinct().count() == 2


def test_part_file_without_a_column_fails_the_check(spark, odd, tmp_path):
    for name in quality_jobs.CHECKED_TABLES:
        read_table(spark, name, odd).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert quality_jobs.load_and_check_tables(spark, str(tmp_path)).count() == 12
    spark.createDataFrame([("09",)], "roleid string").write.mode("append").parquet(str(tmp_path / "cfg_role.parquet"))
    with pytest.raises(ValueError, match="rolename"):
        quality_jobs.load_and_check_tables(spark, str(tmp_path))


def test_coordinator_without_a_city_gets_no_region_report(spark):
    people = users(spark, ("u1", "03", None), ("u2", "03", "x"), ("u2", "02", "X"))
    rows = posts(spark, {"username": "a", "user_input": "u2"})
    with pytest.raises(reports.NoRegion):
        reports.region_content_stats(rows, people, "u1", "3", 2024, 3)
    assert reports.region_content_stats(rows, people, "u2", "03", 2024, 3).count() == 2


def tables_with(spark, folder, subs, batch):
    """A folder of tables with made-up submissions (id, link, user) and requests (seq, link)."""
    rows = [(i, "TikTok", "t", link, user, DAY, None, None) for i, link, user in subs]
    asked = [(seq, "u1", None, "TikTok", "t", link, datetime.datetime(2026, 1, 1)) for seq, link in batch]
    spark.createDataFrame(rows, schema_of("inputan_link")).write.parquet(table_path(folder, "inputan_link"))
    spark.createDataFrame(asked, schema_of("submission_batch")).write.parquet(table_path(folder, "submission_batch"))
    users(spark, ("u1", "02", "X")).write.parquet(table_path(folder, "app_user"))


def test_id_of_a_purged_submission_is_not_issued_again(spark, tmp_path):
    start = str(tmp_path / "start")
    tables_with(spark, start, [(1, "a", "u1"), (2, "b", "gone")], [(1, "c")])
    state = changes.purge_orphan_submissions(spark, start)
    assert [row["id"] for row in state.collect()] == [1]
    purged = state.inputFiles()[0].split("/inputan_link.parquet/")[0]
    for name in ("submission_batch", "app_user"):
        read_table(spark, name, start).write.parquet(table_path(purged, name))
    assert sorted(row["id"] for row in changes.append_submissions(spark, purged).collect()) == [1, 3]


def test_stopped_refresh_starts_the_step_anew(spark, sf001, monkeypatch):
    """The run is stopped while it writes a state: before its files are committed, and after that."""
    want = sorted(map(tuple, refresh.campaign_refresh(spark, sf001).collect()))
    for stop_after_write in (False, True):
        run = new_run_dir(spark, "stopped")

        def stopped(df, table, path):
            if table != "monitoring_link":
                return write_state(df, table, path)
            write_state(df.limit(5) if not stop_after_write else df, table, path)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(changes, "write_state", stopped)
            with pytest.raises(RuntimeError, match="stopped"):
                refresh.campaign_refresh(spark, sf001, run=run)
        assert sorted(map(tuple, refresh.campaign_refresh(spark, sf001, run=run).collect())) == want


def test_states_are_laid_out_by_date(spark, sf01, tmp_path):
    """A month's report reads few of the files."""
    folder = str(tmp_path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_state(read_table(spark, "inputan_link", sf01), "inputan_link", table_path(folder, "inputan_link"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    state = read_table(spark, "inputan_link", folder)
    march = state.where((F.col("tgl_input") >= "2024-03-01") & (F.col("tgl_input") < "2024-04-01"))
    assert march.select(F.input_file_name()).distinct().count() <= 2 < len(state.inputFiles())
    assert read_high_water(spark, table_path(folder, "inputan_link"), state) == state.agg(F.max("id")).first()[0]
