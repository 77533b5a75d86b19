"""Physical plans: every job stays on built-in expressions, and a refresh resumes from finished steps."""

from __future__ import annotations

import inspect

import pytest
from campaignlens.plans import captures, dashboards, listings, menus, quality, refresh
from campaignlens.session import new_run_dir
from campaignlens.sources.tables import Tables
from campaignlens.streaming import monitoring

READ_ONLY = (dashboards, listings, quality, captures, menus)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
WRITES = {"export_monitoring_records", "post_reports", "quarantine_bad_captures", "validate_monitoring_values", "replace_grants",
          "deliver_region_reports", "post_mart"}


def read_only_jobs():
    for module in READ_ONLY:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "location"] and name not in WRITES:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,job", list(read_only_jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_no_python_in_plan(spark, sf001, name, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_refresh_resumes_finished_steps(spark, sf001):
    run = new_run_dir(spark, "campaign_refresh")
    first = refresh.campaign_refresh(spark, sf001, run=run).collect()
    again = refresh.campaign_refresh(spark, sf001, run=run).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


MONTHLY = ("theme_engagement", "creator_theme_engagement", "task_progress", "user_content_stats", "campaign_overview",
           "coordinator_overview", "region_content_stats", "top_accounts", "top_accounts_per_city")


@pytest.mark.parametrize("name", MONTHLY)
def test_month_range_reaches_the_scan(spark, sf001, name):
    plan = getattr(dashboards, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(tgl_input,2024-03-01)" in plan and "LessThan(tgl_input,2024-04-01)" in plan, name


@pytest.mark.parametrize("job", [listings.list_submissions, listings.list_monitored, dashboards.top_accounts], ids=lambda f: f.__name__)
def test_pages_are_top_k_without_a_full_sort(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


@pytest.mark.parametrize("name", ("parse_video_metadata", "extract_page_stats", "reconcile_auto", "hashtag_usage"))
def test_bodies_are_reduced_before_any_shuffle(spark, sf001, name):
    plan = getattr(captures, name)(spark, sf001)._jdf.queryExecution().executedPlan()
    above_exchange = plan.toString().rsplit("Exchange hashpartitioning", 1)
    assert len(above_exchange) == 2 and "body#" not in above_exchange[0]


def test_capture_stream_reads_every_batch_once(spark, sf001, monkeypatch):
    captures = Tables(spark, sf001)["fetch_capture"]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    def run_two_batches(stream, run, handle):
        rows = spark.createDataFrame(captures.rdd.map(counted), captures.schema)
        handle(rows, 0)
        handle(rows, 1)

    monkeypatch.setattr(monitoring, "run_available", run_two_batches)
    state = monitoring.stream_capture_to_monitoring(spark, sf001)
    assert read.value == 2 * captures.count() and state.count() > 0


def test_capture_batches_read_no_starting_rows(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    posts = spark.createDataFrame(t["monitoring_link"].rdd.map(counted), t["monitoring_link"].schema)
    monkeypatch.setattr(monitoring, "read_table", lambda spark, name, location: posts if name == "monitoring_link" else t[name])

    def run_two_batches(stream, run, handle):
        for batch_id in range(2):
            handle(t["fetch_capture"], batch_id)
        assert read.value == 0

    monkeypatch.setattr(monitoring, "run_available", run_two_batches)
    assert monitoring.stream_capture_to_monitoring(spark, sf001).count() > 0 and read.value > 0


def test_capture_stream_matches_once_a_batch(spark, sf001):
    """The fresh rows of a batch are written before they are combined with the starting ones."""
    run = new_run_dir(spark, "stream_capture_to_monitoring")
    monitoring.stream_capture_to_monitoring(spark, sf001, run=run)
    fresh, deltas = (spark.read.parquet(f"{run}/{name}").select("id", "username", "view") for name in ("fresh/v=0", "deltas/batch=0"))
    assert 0 < fresh.count() <= deltas.count() and fresh.exceptAll(deltas).isEmpty()
