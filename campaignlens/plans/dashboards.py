"""Dashboard jobs: read the stored tables of one location and compute one report.

Each job takes the session and the folder holding the tables. The request a dashboard answers (viewer, role,
month, region) is a keyword argument; the defaults are the standard admin view of March 2024.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import month_of
from ..operators import forecast, history, quality, reports
from ..session import new_run_dir
from ..sources.sinks import write_by_month, write_table
from ..sources.tables import Tables

ADMIN_VIEWER = "u00000001"
ADMIN_ROLE = "01"
YEAR, MONTH = 2024, 3
TODAY = datetime.date(2025, 12, 20)


def theme_engagement(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    year: int = YEAR,
    month: int = MONTH,
    region: str | None = None,
) -> DataFrame:
    """Average engagement and post count per campaign theme for one month, within the viewer's scope."""
    t = Tables(spark, location)
    return reports.theme_engagement(t["monitoring_link"], t["app_user"], viewer, role, year, month, region)


def creator_theme_engagement(spark: SparkSession, location: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """The theme dashboard of every creator at once, each over their own measured posts."""
    t = Tables(spark, location)
    return reports.creator_theme_engagement(t["monitoring_link"], t["app_user"], year, month)


def monthly_theme_trend(spark: SparkSession, location: str) -> DataFrame:
    """Theme engagement for every calendar month at once."""
    t = Tables(spark, location)
    return reports.monthly_theme_trend(t["monitoring_link"], t["app_user"])


def task_progress(
    spark: SparkSession, location: str, year: int = YEAR, month: int = MONTH, quota: int = 7
) -> DataFrame:
    """Monthly quota progress of every user."""
    t = Tables(spark, location)
    return reports.task_progress(t["inputan_link"], t["app_user"], year, month, quota)


def monthly_task_progress(spark: SparkSession, location: str, quota: int = 7) -> DataFrame:
    """Quota progress of every user in every month of the data span."""
    t = Tables(spark, location)
    return reports.monthly_task_progress(t["inputan_link"], t["app_user"], quota)


def user_content_stats(spark: SparkSession, location: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """Per submitter and ranked account: the month's counter totals and average engagement."""
    t = Tables(spark, location)
    return reports.user_content_stats(t["monitoring_link"], year, month)


def campaign_overview(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    year: int = YEAR,
    month: int = MONTH,
    region: str = "ALL",
) -> DataFrame:
    """One-row monthly summary of measured content, counters and average engagement."""
    t = Tables(spark, location)
    return reports.campaign_overview(t["monitoring_link"], t["app_user"], viewer, role, year, month, region)


def city_monthly_overview(spark: SparkSession, location: str) -> DataFrame:
    """The one-row overview for every city and month."""
    t = Tables(spark, location)
    return reports.city_monthly_overview(t["monitoring_link"], t["app_user"])


def coordinator_overview(spark: SparkSession, location: str, year: int = YEAR, month: int = MONTH) -> DataFrame:
    """The monthly overview for every regional coordinator, each locked to their own city."""
    t = Tables(spark, location)
    return reports.coordinator_overview(t["monitoring_link"], t["app_user"], year, month)


def region_content_stats(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    year: int = YEAR,
    month: int = MONTH,
    region: str = "ALL",
) -> DataFrame:
    """Monthly content counts, counter totals and engagement per city and ranked account."""
    t = Tables(spark, location)
    return reports.region_content_stats(t["monitoring_link"], t["app_user"], viewer, role, year, month, region)


def top_accounts(
    spark: SparkSession, location: str, year: int = YEAR, month: int = MONTH, region: str = "ALL", k: int = 10
) -> DataFrame:
    """Monthly leaderboard of the k accounts with the highest average engagement."""
    t = Tables(spark, location)
    return reports.top_accounts(t["monitoring_link"], t["app_user"], year, month, region, k)


def top_accounts_per_city(
    spark: SparkSession, location: str, year: int = YEAR, month: int = MONTH, k: int = 10
) -> DataFrame:
    """The monthly k-account leaderboard of every city."""
    t = Tables(spark, location)
    return reports.top_accounts_per_city(t["monitoring_link"], t["app_user"], year, month, k)


def engagement_level_mix(spark: SparkSession, location: str) -> DataFrame:
    """Monthly count of measured posts by engagement level recomputed from stored counters."""
    return reports.engagement_level_mix(Tables(spark, location)["monitoring_link"])


def approx_distinct_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct ranked accounts per month and theme."""
    return reports.approx_distinct_accounts(Tables(spark, location)["monitoring_link"])


def approx_engagement_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of stored engagement per theme."""
    return reports.approx_engagement_quantiles(Tables(spark, location)["monitoring_link"])


def platform_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Monthly posts, counter totals and average engagement per platform, to compare platforms."""
    return reports.platform_engagement(Tables(spark, location)["monitoring_link"])


def engagement_by_submitter_city(spark: SparkSession, location: str) -> DataFrame:
    """Monthly engagement per theme and submitter's city, to compare regions within a campaign."""
    t = Tables(spark, location)
    return reports.engagement_by_submitter_city(t["monitoring_link"], t["app_user"])


def creator_retention(spark: SparkSession, location: str) -> DataFrame:
    """How many creators keep submitting in the months after their first submission."""
    return reports.creator_retention(Tables(spark, location)["inputan_link"])


def deliver_region_reports(
    spark: SparkSession, location: str, today: datetime.date = TODAY, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Writes the region report of every city with a coordinator, by default for the month of ``today``.

    Coordinators without a city get none; they are listed in ``refused``.
    """
    t = Tables(spark, location)
    run = new_run_dir(spark, "deliver_region_reports")
    found = reports.coordinator_region_reports(t["monitoring_link"], t["app_user"], *month_of(today, year, month))
    found.write.partitionBy("region").parquet(f"{run}/reports")
    written = spark.read.schema(found.schema).parquet(f"{run}/reports")
    sizes = reports.region_report_sizes(t["app_user"], written)
    write_table(sizes.where("refused").select("userid"), f"{run}/refused")
    return sizes


def post_mart(spark: SparkSession, location: str) -> DataFrame:
    """Writes the table of submissions and their measured counters that reports and analysts read, a folder a month.

    Measured posts with invalid values, and those without a submission, are set apart beside it.
    """
    t = Tables(spark, location)
    subs, posts = t["inputan_link"], t["monitoring_link"]
    run = new_run_dir(spark, "post_mart")
    bad, good = quality.split_monitoring_values(posts)
    write_table(bad, f"{run}/invalid_posts")
    write_table(posts.join(subs.select("id"), "id", "left_anti"), f"{run}/posts_without_submission")
    mart = reports.post_mart(subs, good, t["app_user"])
    write_by_month(mart, f"{run}/post_mart")
    return spark.read.schema(mart.schema).parquet(f"{run}/post_mart").select(*mart.columns)


def submission_forecast(
    spark: SparkSession, location: str, today: datetime.date = TODAY, quota: int = 7
) -> DataFrame:
    """What each city's creators lack to this month's quotas, and whether the pace of the last weeks is enough."""
    t = Tables(spark, location)
    return forecast.submission_forecast(t["inputan_link"], t["app_user"], today, quota)


def counters_after_week(spark: SparkSession, location: str) -> DataFrame:
    """Every submission with the counters it had one week after it was submitted."""
    t = Tables(spark, location)
    return history.counters_at_age(t["inputan_link"], t["fetch_capture"], days=7)


def theme_shared_accounts(spark: SparkSession, location: str) -> DataFrame:
    """About how many accounts each two campaign themes share, to see which campaigns reach new accounts."""
    return reports.theme_shared_accounts(Tables(spark, location)["monitoring_link"])


def region_drilldown(spark: SparkSession, location: str) -> DataFrame:
    """Monthly totals at every level from the whole country down to the village."""
    t = Tables(spark, location)
    return reports.region_drilldown(t["monitoring_link"], t["app_user"])


def region_at_submission(spark: SparkSession, location: str) -> DataFrame:
    """The city each creator lived in when submitting, so that a later move shifts no past post to another region."""
    t = Tables(spark, location)
    return history.region_at_submission(t["inputan_link"], t["profile_batch"], t["app_user"])


def submission_bursts(spark: SparkSession, location: str) -> DataFrame:
    """The sittings in which each creator sent requests, to find quotas that were filled in one go."""
    return history.submission_bursts(Tables(spark, location)["submission_batch"])


def account_view_shifts(spark: SparkSession, location: str) -> DataFrame:
    """When each account's views per post rose or fell most, to spot bought views and lost reach."""
    return history.account_view_shifts(Tables(spark, location)["monitoring_link"])
