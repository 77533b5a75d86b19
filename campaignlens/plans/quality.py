"""Data-quality jobs: duplicates, orphans, validation, drift, coverage and table health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph, joins, lookalikes, quality, reposts
from ..session import new_run_dir
from ..sources.schemas import CHECKED_TABLES
from ..sources.sinks import write_table
from ..sources.tables import Tables, check_parts, read_table


def find_duplicate_links(spark: SparkSession, location: str) -> DataFrame:
    """For each new request link already submitted, the earlier submission's id, submitter, city and date."""
    t = Tables(spark, location)
    return joins.find_duplicate_links(t["submission_batch"], t["inputan_link"], t["app_user"])


def find_edit_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """For each edit request, another stored submission already holding the edited link."""
    t = Tables(spark, location)
    return joins.find_edit_conflicts(t["submission_batch"], t["inputan_link"], t["app_user"])


def stored_duplicate_links(spark: SparkSession, location: str) -> DataFrame:
    """Stored submissions sharing one link up to case and surrounding spaces."""
    return joins.stored_duplicate_links(Tables(spark, location)["inputan_link"])


def identify_videos(spark: SparkSession, location: str) -> DataFrame:
    """The platform video id of each submitted link."""
    return quality.identify_videos(Tables(spark, location)["inputan_link"])


def duplicate_video_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Submissions pointing to the same post through equal link keys or video ids, transitively."""
    return graph.duplicate_video_clusters(Tables(spark, location)["inputan_link"])


def orphan_submitters(spark: SparkSession, location: str) -> DataFrame:
    """Submitters without a user row, with their submission and post counts."""
    t = Tables(spark, location)
    return joins.orphan_submitters(t["inputan_link"], t["monitoring_link"], t["app_user"])


def duplicate_user_ids(spark: SparkSession, location: str) -> DataFrame:
    """User ids held by more than one user row."""
    return joins.duplicate_user_ids(Tables(spark, location)["app_user"])


def score_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Each measured post's engagement rate and level from its stored counters."""
    return quality.score_engagement(Tables(spark, location)["monitoring_link"])


def engagement_drift(spark: SparkSession, location: str) -> DataFrame:
    """Measured posts whose stored engagement disagrees with the recomputed rate."""
    return quality.engagement_drift(Tables(spark, location)["monitoring_link"])


def video_id_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Measured posts whose stored video id differs from the id in their link."""
    return quality.video_id_mismatch(Tables(spark, location)["monitoring_link"])


def validate_monitoring_values(spark: SparkSession, location: str) -> DataFrame:
    """Writes posts that a strict numeric reading would reject apart from the clean table; returns the former."""
    bad, good = quality.split_monitoring_values(Tables(spark, location)["monitoring_link"])
    run = new_run_dir(spark, "validate_monitoring_values")
    write_table(bad, f"{run}/quarantined")
    write_table(good, f"{run}/monitoring_link")
    return spark.read.parquet(f"{run}/quarantined")


def validate_submission_batch(spark: SparkSession, location: str) -> DataFrame:
    """The first missing required field of each request row."""
    return quality.validate_submission_batch(Tables(spark, location)["submission_batch"])


def capture_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per month and platform, how many submissions were measured, captured and reconciled."""
    t = Tables(spark, location)
    return quality.capture_coverage(t["inputan_link"], t["monitoring_link"], t["fetch_capture"])


def load_and_check_tables(spark: SparkSession, location: str) -> DataFrame:
    """Reads every table with its declared schema (failing on a mismatch) and reports its key health."""
    for name in CHECKED_TABLES:
        check_parts(spark, name, location)
    checks = [quality.table_health(name, read_table(spark, name, location)) for name in CHECKED_TABLES]
    return reduce(DataFrame.unionByName, checks)


def team_photo_check(spark: SparkSession, location: str) -> DataFrame:
    """Team members and activities whose photo names do not look like stored photo files."""
    t = Tables(spark, location)
    return quality.photo_name_check(t["team"], t["kegiatan"])


def capture_latency(spark: SparkSession, location: str) -> DataFrame:
    """Per month and fetch kind, how long after a submission usable captures arrive."""
    t = Tables(spark, location)
    return quality.capture_latency(t["fetch_capture"], t["inputan_link"])


def capture_worklist(spark: SparkSession, location: str) -> DataFrame:
    """The video links that the next fetch run has to fetch."""
    t = Tables(spark, location)
    return quality.capture_worklist(t["inputan_link"], t["fetch_capture"])


def title_reposts(spark: SparkSession, location: str) -> DataFrame:
    """Measured posts whose title nearly repeats an earlier post's, so that copied content doesn't fill quotas."""
    return reposts.title_reposts(Tables(spark, location)["monitoring_link"])


def account_lookalikes(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose name is one typing error away from a busier account's: misspelt entries and imitations."""
    return lookalikes.account_lookalikes(Tables(spark, location)["monitoring_link"])
