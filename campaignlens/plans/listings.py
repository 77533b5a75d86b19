"""Listing, lookup and picker jobs over the stored tables.

The defaults are the standard requests: an admin (``u00000001``, role ``01``) listing TikTok submissions of
the first half of 2024 and the unfiltered monitoring listing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import joins, listings
from ..session import new_run_dir
from ..sources.sinks import export_records
from ..sources.tables import Tables

ADMIN_VIEWER = "u00000001"
ADMIN_ROLE = "01"
SUBMISSION_REQUEST = {
    "medsos": " tiktok",
    "tema": "",
    "start": datetime.date(2024, 1, 1),
    "end": datetime.date(2024, 6, 30),
}


def list_submissions(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    page: int = 1,
    per_page: int = 30,
    **request,
) -> DataFrame:
    """One page of the submissions a viewer may see, filtered and newest first."""
    t = Tables(spark, location)
    args = {**SUBMISSION_REQUEST, **request}
    return listings.list_submissions(t["inputan_link"], t["app_user"], viewer, role, page=page, per_page=per_page, **args)


def submission_page_count(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    per_page: int = 30,
    **request,
) -> DataFrame:
    """Rows and pages of the submission listing."""
    t = Tables(spark, location)
    args = {**SUBMISSION_REQUEST, **request}
    return listings.submission_page_count(t["inputan_link"], t["app_user"], viewer, role, per_page=per_page, **args)


def list_monitored(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    page: int = 1,
    per_page: int = 10,
    **request,
) -> DataFrame:
    """One page of measured posts ranked by engagement."""
    t = Tables(spark, location)
    return listings.list_monitored(
        t["monitoring_link"], t["app_user"], viewer, role, page=page, per_page=per_page, **request
    )


def monitored_page_count(
    spark: SparkSession,
    location: str,
    viewer: str = ADMIN_VIEWER,
    role: str | None = ADMIN_ROLE,
    per_page: int = 10,
    **request,
) -> DataFrame:
    """Rows and pages of the monitoring listing."""
    t = Tables(spark, location)
    return listings.monitored_page_count(
        t["monitoring_link"], t["app_user"], viewer, role, per_page=per_page, **request
    )


def export_monitoring_records(
    spark: SparkSession, location: str, viewer: str = ADMIN_VIEWER, role: str | None = ADMIN_ROLE
) -> DataFrame:
    """Writes the full monitoring listing as JSON records (null fields kept); returns the written records."""
    t = Tables(spark, location)
    rows = listings.monitoring_records(t["monitoring_link"], t["app_user"], viewer, role)
    path = export_records(rows, new_run_dir(spark, "export_monitoring_records") + "/records")
    return spark.read.schema(rows.schema).json(path)


def search_accounts(spark: SparkSession, location: str, term: str = "kabar_k") -> DataFrame:
    """Measured posts whose account handle or submitter id contains the term."""
    posts = Tables(spark, location)["monitoring_link"]
    return listings.apply_all(posts, [listings.search_filter(term)]).select("id", "username", "user_input")


def submission_detail(spark: SparkSession, location: str) -> DataFrame:
    """The submissions named by the ids of the request batch, flagging missing ids."""
    t = Tables(spark, location)
    return listings.submission_detail(t["inputan_link"], t["submission_batch"])


def monitored_detail(spark: SparkSession, location: str) -> DataFrame:
    """The measured posts named by the ids of the request batch, in detail form."""
    t = Tables(spark, location)
    return listings.monitored_detail(t["monitoring_link"], t["submission_batch"])


def attach_region(spark: SparkSession, location: str) -> DataFrame:
    """Every measured post with its submitter's current city."""
    t = Tables(spark, location)
    return joins.attach_region(t["monitoring_link"], t["app_user"])


def active_regions(spark: SparkSession, location: str) -> DataFrame:
    """Cities with at least one submission, for a region picker."""
    t = Tables(spark, location)
    return joins.active_regions(t["inputan_link"], t["app_user"])


def user_regions(spark: SparkSession, location: str) -> DataFrame:
    """The distinct cities recorded for each user."""
    return joins.user_regions(Tables(spark, location)["app_user"])


def coordinator_visibility(spark: SparkSession, location: str) -> DataFrame:
    """How many submissions each coordinator's same-city scope shows."""
    t = Tables(spark, location)
    return joins.coordinator_visibility(t["inputan_link"], t["app_user"])


def list_users(spark: SparkSession, location: str) -> DataFrame:
    """Full user listing by name."""
    return listings.list_users(Tables(spark, location)["app_user"])


def user_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Profile view of every user, without credentials."""
    return listings.user_profiles(Tables(spark, location)["app_user"])


def list_team(spark: SparkSession, location: str) -> DataFrame:
    """Field-team members, newest first."""
    return listings.newest_first(Tables(spark, location)["team"])


def list_activities(spark: SparkSession, location: str) -> DataFrame:
    """Activities, newest first."""
    return listings.newest_first(Tables(spark, location)["kegiatan"])


def list_roles(spark: SparkSession, location: str) -> DataFrame:
    """The roles a user can hold, for role pickers."""
    return listings.list_roles(Tables(spark, location)["cfg_role"])


def resolve_roles(spark: SparkSession, location: str) -> DataFrame:
    """Each user's effective role."""
    t = Tables(spark, location)
    return joins.resolve_roles(t["app_user"], t["cfg_role"])


def user_role_labels(spark: SparkSession, location: str) -> DataFrame:
    """Users with a role display label."""
    t = Tables(spark, location)
    return joins.user_role_labels(t["app_user"], t["cfg_role"])
