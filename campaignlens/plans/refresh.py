"""End-to-end jobs: the monthly dashboard bundle and the full campaign refresh.

``campaign_refresh`` runs intake, edits, capture upsert and report rebuild as steps that each write to their
own folder of one run. Run it again with the same ``run`` folder after a stop and finished steps are read
back instead of recomputed, while a step that was stopped halfway starts anew.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, quality, reports
from ..operators.ingest import reconcile_auto
from ..session import new_run_dir
from ..sources.sinks import read_high_water, replace_months, write_by_month, write_table
from ..sources.tables import Tables, path_exists, read_table, table_path
from .changes import materializer, persist, persist_state
from .dashboards import ADMIN_ROLE, ADMIN_VIEWER, MONTH, YEAR

AS_OF = datetime.date(2026, 1, 5)


def monthly_dashboard(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    year: int = YEAR,
    month: int = MONTH,
    region: str = "ALL",
) -> DataFrame:
    """Computes and writes every dashboard widget of one month and viewer; returns each widget's row count."""
    t = Tables(spark, location)
    posts, subs, users = t["monitoring_link"], t["inputan_link"], t["app_user"]
    widgets = {
        "themes": reports.theme_engagement(posts, users, viewer, role, year, month),
        "quota": reports.task_progress(subs, users, year, month).where(F.col("userid") == F.lit(viewer)),
        "accounts": reports.user_content_stats(posts, year, month).where(F.col("user_input") == F.lit(viewer)),
        "overview": reports.campaign_overview(posts, users, viewer, role, year, month, region),
        "regions": reports.region_content_stats(posts, users, viewer, role, year, month, region),
        "leaderboard": reports.top_accounts(posts, users, year, month, region),
    }
    run = new_run_dir(spark, "monthly_dashboard")
    counts = []
    for name, df in widgets.items():
        path = f"{run}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "widget string, path string, rows bigint")


def _step(spark: SparkSession, run: str, name: str, build: Callable[[str], None]) -> str:
    """The folder of a finished step, which ``build`` fills if there is none yet.

    Every attempt fills a folder of its own, and the step counts as finished once that folder's name is stored. So what a
    stopped attempt left behind is neither read nor in the way.
    """
    done = f"{run}/{name}/finished"
    if path_exists(spark, done):
        return f"{run}/{name}/{spark.read.parquet(done).agg(F.min('attempt')).first()[0]}"
    attempt = f"attempt-{uuid.uuid4().hex[:10]}"
    build(f"{run}/{name}/{attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(done)
    return f"{run}/{name}/{attempt}"


def campaign_refresh(
    spark: SparkSession, location: str, run: str | None = None, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Takes the request batch and captures through submissions and measured posts into monthly reports.

    Returns the rebuilt monthly theme trend. Pass the ``run`` folder of a stopped run to resume it.
    """
    run = run or new_run_dir(spark, "campaign_refresh")
    t = Tables(spark, location)
    batch, captures, users = t["submission_batch"], t["fetch_capture"], t["app_user"]

    def appended(folder: str) -> None:
        subs = t["inputan_link"]
        high = read_high_water(spark, table_path(location, "inputan_link"), subs)
        change = changes.append_submissions(subs, batch, as_of, high, materialize=materializer(spark, folder))
        persist(spark, location, "campaign_refresh", "inputan_link", change, run=folder)

    new_links = _step(spark, run, "new_links", appended)

    def edited(folder: str) -> None:
        subs = read_table(spark, "inputan_link", new_links)
        change = changes.update_submissions(subs, batch, as_of, materializer(spark, folder))
        persist(spark, new_links, "campaign_refresh", "inputan_link", change, run=folder)

    edits = _step(spark, run, "edits", edited)

    def measured(folder: str) -> None:
        subs = read_table(spark, "inputan_link", edits)
        reconciled = materializer(spark, folder, "reconciled")(reconcile_auto(captures))
        change = changes.build_monitoring(
            t["monitoring_link"], captures, subs, materializer(spark, folder, "updates"), reconciled
        )
        failed = reconciled.where(~F.col("ok")).select("url", "error")
        persist(
            spark, location, "campaign_refresh", "monitoring_link", change, {"failed_captures": failed}, run=folder
        )

    posts = read_table(spark, "monitoring_link", _step(spark, run, "measured_posts", measured))
    subs = read_table(spark, "inputan_link", edits)
    reports_of = {
        "city_monthly_overview": lambda: reports.city_monthly_overview(posts, users),
        "monthly_task_progress": lambda: reports.monthly_task_progress(subs, users),
        "monthly_theme_trend": lambda: reports.monthly_theme_trend(posts, users),
    }
    folders = {
        name: _step(spark, run, name, lambda folder, build=build: write_table(build(), folder))
        for name, build in reports_of.items()
    }
    return spark.read.parquet(folders["monthly_theme_trend"])


def refresh_post_mart(
    spark: SparkSession, location: str, as_of: datetime.date = AS_OF, run: str | None = None
) -> DataFrame:
    """Brings the stored post mart up to date after a request batch; only months with changed rows are written anew.

    Edits are applied first, then the new links. The folder ``run`` ends up with the mart, the next state of the
    submissions and the rejected requests. Posts and users stay as they are, so only requested submissions can change
    their row, and only their rows are worked out again. Returns every month with its rows and how many of them changed.
    """
    run = run or new_run_dir(spark, "refresh_post_mart")
    t = Tables(spark, location)
    subs, users, batch = t["inputan_link"], t["app_user"], t["submission_batch"]
    _, posts = quality.split_monitoring_values(t["monitoring_link"])
    mart = reports.post_mart(subs, posts, users)
    path = write_by_month(mart, f"{run}/post_mart")
    stored = spark.read.schema(mart.schema).parquet(path).select(*mart.columns)

    high = read_high_water(spark, table_path(location, "inputan_link"), subs)
    edit = changes.update_submissions(subs, batch, as_of, materializer(spark, run, "edits"))
    intake = changes.append_submissions(
        edit.state, batch, as_of, high, materialize=materializer(spark, run, "new_links")
    )
    write_table(edit.rejected.unionByName(intake.rejected), f"{run}/rejected")
    state = persist_state(spark, location, run, "inputan_link", intake.state, intake.high_water)

    asked = batch.select("id").unionByName(intake.extra["accepted"].select("id")).where("id IS NOT NULL").distinct()
    fresh = reports.post_mart(state.join(asked, "id", "left_semi"), posts, users)
    changed = materializer(spark, run, "changed")(fresh.exceptAll(stored.join(asked, "id", "left_semi")))
    months = changed.groupBy("month").agg(F.count(F.lit(1)).alias("changed"))
    touched = stored.join(months, stored["month"].eqNullSafe(months["month"]), "left_semi")
    unchanged = touched.join(changed.select("id"), "id", "left_anti").select(*mart.columns)
    replace_months(materializer(spark, run, "months")(unchanged.unionByName(changed)), path)

    spark.catalog.refreshByPath(path)
    sizes = spark.read.schema(mart.schema).parquet(path).groupBy("month").agg(F.count(F.lit(1)).alias("submissions"))
    rows = sizes.join(months.withColumnRenamed("month", "of"), F.col("month").eqNullSafe(F.col("of")), "left")
    number = F.coalesce("changed", F.lit(0))
    return rows.select("month", "submissions", number.alias("changed"), (number > 0).alias("rewritten"))
