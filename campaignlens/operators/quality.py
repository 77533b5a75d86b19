"""Data-quality checks over the stored tables: validation, drift, coverage and table health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import (
    ENGAGEMENT_TYPE,
    link_key,
    month_start,
    nonempty,
    round_2,
    row_digest,
    strict_decimal,
    valid_decimal_text,
    valid_integer_text,
    video_id,
)
from ..functions.engagement import level_of, stored_raw_rate
from .ingest import reconcile_auto
from .reports import COUNTERS

# A stored photo name: a 32-digit hex id, or a UUID, an underscore and the uploaded name; then an image type.
PHOTO_NAME_PATTERN = (
    r"^([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}_.+)"
    r"\.(?i:jpg|jpeg|png|gif|webp)$"
)


def identify_videos(subs: DataFrame) -> DataFrame:
    """The platform video id of every submitted link."""
    return subs.select("id", "link", video_id("link").alias("video_id"))


def score_engagement(posts: DataFrame) -> DataFrame:
    """Engagement rate (two places) and level of every measured post from its stored counters."""
    raw = stored_raw_rate("view", "liked", "comment")
    return posts.select("id", round_2(raw).alias("rate"), level_of(raw).alias("level"))


def engagement_drift(posts: DataFrame) -> DataFrame:
    """Posts whose stored engagement differs from the recomputed rate by more than 0.01 (exactly)."""
    stored = strict_decimal("engagement")
    recomputed = round_2(stored_raw_rate("view", "liked", "comment"))
    scored = posts.select("id", stored.alias("s"), recomputed.alias("r")).where(
        F.col("s").isNotNull() & F.col("r").isNotNull()
    )
    diff = F.col("s") - F.col("r").cast(ENGAGEMENT_TYPE)
    return scored.where(F.abs(diff) > F.lit(0.01)).select(
        "id",
        F.col("s").cast("double").alias("stored"),
        F.col("r").alias("recomputed"),
        diff.cast("double").alias("diff"),
    )


def video_id_mismatch(posts: DataFrame) -> DataFrame:
    """Posts whose stored video id differs from the one in their link (null differs from a value)."""
    derived = video_id("link")
    return posts.select("id", "link", "video_id", derived.alias("derived")).where(
        ~F.col("video_id").eqNullSafe(F.col("derived"))
    )


def monitoring_bad_columns(posts: DataFrame) -> DataFrame:
    """Every post with ``bad_columns``: the columns a strict numeric reading would reject, in column order."""
    checks: list[Column] = [
        F.when(F.col(c).isNotNull() & ~valid_integer_text(F.col(c)), F.lit(c)) for c in COUNTERS
    ]
    checks.append(
        F.when(
            F.col("engagement").isNotNull() & ~valid_decimal_text(F.col("engagement")), F.lit("engagement")
        )
    )
    return posts.withColumn("bad_columns", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def split_monitoring_values(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(invalid posts as id and bad columns, the remaining posts with all their columns)."""
    marked = monitoring_bad_columns(posts)
    bad = marked.where(F.size("bad_columns") > 0).select("id", "bad_columns")
    good = marked.where(F.size("bad_columns") == 0).drop("bad_columns")
    return bad, good


MISSING_REASONS = (("medsos", "missing_medsos"), ("link", "missing_link"), ("tema", "missing_tema"))


def validate_submission_batch(batch: DataFrame) -> DataFrame:
    """The first missing required field of each distinct request (tema is required only for edits)."""
    rows = batch.dropDuplicates(["seq"])
    is_edit = F.col("id").isNotNull()
    reason = F.lit(None).cast("string")
    for field, label in reversed(MISSING_REASONS):
        missing = nonempty(field).isNull()
        if field == "tema":
            missing = missing & is_edit
        reason = F.when(missing, F.lit(label)).otherwise(reason)
    return rows.select("seq", is_edit.alias("is_edit"), reason.alias("reject_reason"))


def capture_coverage(subs: DataFrame, posts: DataFrame, captures: DataFrame) -> DataFrame:
    """Per month and platform: submissions, and how many were measured, captured and reconciled."""
    measured = posts.select(F.col("id").alias("_mid")).distinct()
    captured = captures.select(F.lower("url").alias("_ckey")).distinct()
    reconciled = reconcile_auto(captures).where(F.col("ok")).select(F.lower("url").alias("_rkey")).distinct()
    rows = subs.select(
        "id",
        month_start("tgl_input").alias("month"),
        F.lower(F.trim("medsos")).alias("platform"),
        link_key("link").alias("_key"),
    )
    rows = rows.join(measured, rows["id"] == measured["_mid"], "left")
    rows = rows.join(captured, rows["_key"] == captured["_ckey"], "left")
    rows = rows.join(reconciled, rows["_key"] == reconciled["_rkey"], "left")
    return rows.groupBy("month", "platform").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count("_mid").alias("measured"),
        F.count("_ckey").alias("captured"),
        F.count("_rkey").alias("reconciled"),
    )


def table_health(name: str, df: DataFrame) -> DataFrame:
    """Row count, null and repeated first-column values and repeated whole rows, in one aggregation pipeline.

    Rows are first grouped on (first column, row digest), giving distinct rows and their multiplicity, then
    on the first column, then summed, so no intermediate result is joined back.
    """
    first = df.columns[0]
    # Whole rows are compared through a digest, so wide text columns such as captured bodies are never shuffled.
    distinct_rows = df.groupBy(F.col(first), row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_m"))
    per_first = distinct_rows.groupBy(first).agg(F.sum("_m").alias("_k"), F.count(F.lit(1)).alias("_d"))
    return per_first.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_k"))), F.lit(0)).cast("bigint").alias("null_first"),
        F.coalesce(
            F.sum(F.when(F.col(first).isNotNull() & (F.col("_k") > 1), F.col("_k"))), F.lit(0)
        ).cast("bigint").alias("repeated_first"),
        (F.coalesce(F.sum("_k"), F.lit(0)) - F.coalesce(F.sum("_d"), F.lit(0))).cast("bigint").alias("repeated_rows"),
    )


def photo_name_check(team: DataFrame, activities: DataFrame) -> DataFrame:
    """Photo names that do not look like stored photo files, with where they were found."""
    members = team.select(
        F.lit("team").alias("table_name"), "id", F.lit("file").alias("column"), F.col("file").alias("file_name")
    )
    # The three photo columns of an activity are unpivoted in one pass over the table.
    shots = activities.select(
        "id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("file_name")) for c in ("file1", "file2", "file3")])).alias("p"),
    ).select(F.lit("kegiatan").alias("table_name"), "id", "p.column", "p.file_name")
    names = members.unionByName(shots)
    return names.where(F.col("file_name").isNotNull() & ~F.col("file_name").rlike(PHOTO_NAME_PATTERN))


def capture_latency(captures: DataFrame, subs: DataFrame, late_after: int = 7) -> DataFrame:
    """Per month and fetch kind: how many days after the submission usable captures arrive, and how many arrive late.

    A capture belongs to the latest submission of its link that is not after it.
    """
    # A link has at most one date a day, however many submissions share it.
    dates = subs.groupBy(link_key("link").alias("key")).agg(F.collect_set("tgl_input").alias("dates")).where("key IS NOT NULL")
    usable = captures.where(F.col("error").isNull()).select("seq", "url", "kind", "fetched_at").dropDuplicates(["seq"])
    fetched = F.col("fetched_at").cast("date")
    submitted = F.array_max(F.filter("dates", lambda d: d <= fetched)).alias("submitted")
    timed = usable.join(dates, F.lower("url") == F.col("key")).select("kind", fetched.alias("fetched"), submitted)
    days = F.datediff("fetched", "submitted").alias("days")
    counts = timed.where("submitted IS NOT NULL").groupBy(month_start("submitted").alias("month"), "kind", days).count()
    # Ranks from the counts of each number of days, so no group's captures are sorted.
    group = Window.partitionBy("month", "kind")
    upto = F.sum("count").over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumns({"upto": upto, "n": F.sum("count").over(group)})
    return ranked.groupBy("month", "kind").agg(
        F.sum("count").alias("captures"),
        F.min(F.when(F.col("upto") * 10 >= F.col("n") * 5, F.col("days"))).alias("median_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("n") * 9, F.col("days"))).alias("p90_days"),
        F.coalesce(F.sum(F.when(F.col("days") > late_after, F.col("count"))), F.lit(0)).alias("late"),
    )


def capture_worklist(subs: DataFrame, captures: DataFrame) -> DataFrame:
    """Submitted video links whose views were never captured, with what was tried so far."""
    asked = subs.where((F.lower(F.trim("medsos")) == "tiktok") & (link_key("link") != ""))
    links = asked.groupBy(link_key("link").alias("key")).agg(
        F.min_by(F.trim("link"), "id").alias("url"),
        F.count(F.lit(1)).alias("submissions"),
        F.min("tgl_input").alias("first_submitted"),
    )
    counted = reconcile_auto(captures).where("ok AND views IS NOT NULL").select(F.lower("url").alias("key"))
    tries = captures.select(F.lower("url").alias("key"), "seq", "error").dropDuplicates(["seq"]).groupBy("key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("error", F.when(F.col("error").isNotNull(), F.col("seq"))).alias("last_error"),
    )
    return links.join(counted, "key", "left_anti").join(tries, "key", "left").select(
        "url", "submissions", "first_submitted", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_error"
    )
