"""Capture jobs: parse captured fetch responses, choose one record per link, report and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..session import new_run_dir
from ..sources.sinks import export_records
from ..sources.tables import Tables


def _captures(spark: SparkSession, location: str) -> DataFrame:
    return Tables(spark, location)["fetch_capture"]


def parse_video_metadata(spark: SparkSession, location: str) -> DataFrame:
    """One flat record per captured video-metadata document."""
    return ingest.parse_video_metadata(_captures(spark, location))


def parse_oembed(spark: SparkSession, location: str) -> DataFrame:
    """One flat record per captured oEmbed document."""
    return ingest.parse_oembed(_captures(spark, location))


def parse_item_detail(spark: SparkSession, location: str) -> DataFrame:
    """The last usable item-detail response per link."""
    return ingest.parse_item_detail(_captures(spark, location))


def extract_page_stats(spark: SparkSession, location: str) -> DataFrame:
    """Counters found in captured page HTML."""
    return ingest.extract_page_stats(_captures(spark, location))


def normalize_hashtags(spark: SparkSession, location: str) -> DataFrame:
    """The hashtag list of each captured metadata document."""
    return ingest.normalize_hashtags(_captures(spark, location))


def hashtag_usage(spark: SparkSession, location: str) -> DataFrame:
    """How many captured posts use each hashtag."""
    return ingest.hashtag_usage(_captures(spark, location))


def reconcile_auto(spark: SparkSession, location: str) -> DataFrame:
    """One stats record per link by the default fallback rule."""
    return ingest.reconcile_auto(_captures(spark, location))


def reconcile_browser(spark: SparkSession, location: str) -> DataFrame:
    """One stats record per link from the browser captures."""
    return ingest.reconcile_browser(_captures(spark, location))


def capture_failures(spark: SparkSession, location: str) -> DataFrame:
    """Failed fetches per kind and error message."""
    return ingest.capture_failures(_captures(spark, location))


def post_reports(spark: SparkSession, location: str) -> DataFrame:
    """Writes one nested JSON report per captured link (null fields kept) and returns the written records."""
    reports = ingest.post_reports(ingest.reconcile_auto(_captures(spark, location)))
    path = export_records(reports, new_run_dir(spark, "post_reports") + "/records")
    return spark.read.schema(reports.schema).json(path)


def quarantine_bad_captures(spark: SparkSession, location: str) -> DataFrame:
    """Writes successful fetches once, the unusable ones in a folder of their own; returns these with the reason."""
    marked = ingest.mark_bad_captures(_captures(spark, location)).withColumn("is_usable", F.col("reason").isNull())
    path = new_run_dir(spark, "quarantine_bad_captures") + "/captures"
    marked.write.partitionBy("is_usable").parquet(path)
    written = spark.read.schema(marked.schema).parquet(path)
    return written.where(~F.col("is_usable")).select("seq", "url", "kind", "reason")
