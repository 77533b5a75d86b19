"""Change jobs: apply request batches and purge rules, writing the next table state to a new location.

Every job writes into a fresh run folder under the shared output root: the next state of the table, where readers of
that folder look for it, with the highest issued id beside it, and the rejected requests with their reason. It
returns the next state as read back from where it was written, so the result is what was persisted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes
from ..operators.ingest import reconcile_auto
from ..session import new_run_dir
from ..sources.schemas import NUMBERED_TABLES
from ..sources.sinks import read_high_water, write_high_water, write_state, write_table
from ..sources.tables import Tables, read_table, table_path

AS_OF = datetime.date(2026, 1, 5)


def materializer(spark: SparkSession, run: str, name: str = "decisions"):
    """Writes a frame once into the run folder and reads it back, cutting its lineage there."""

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{run}/{name}"
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    return materialize


def persist_state(
    spark: SparkSession, location: str, run: str, table: str, state: DataFrame, high_water: int | None = None
) -> DataFrame:
    """Writes a table's next state into the folder ``run`` and reads it back.

    The highest issued id goes first: ``high_water`` if the change issued ids, else what ``location`` holds. So no state
    is ever without it, and the id of a deleted row is not issued again.
    """
    path = table_path(run, table)
    if high_water is None and table in NUMBERED_TABLES:
        high_water = read_high_water(spark, table_path(location, table), read_table(spark, table, location))
    if high_water is not None:
        write_high_water(spark, path, high_water)
    write_state(state, table, path)
    return read_table(spark, table, run)


def persist(
    spark: SparkSession,
    location: str,
    job: str,
    table: str,
    change: changes.Change,
    extra: dict | None = None,
    run: str | None = None,
) -> DataFrame:
    """Writes a change of a table of ``location`` (state, rejected rows, extra outputs); returns the written state."""
    run = run or new_run_dir(spark, job)
    state = persist_state(spark, location, run, table, change.state, change.high_water)
    write_table(change.rejected, f"{run}/rejected")
    for name, df in (extra or {}).items():
        write_table(df, f"{run}/{name}")
    return state


def persist_purge(spark: SparkSession, location: str, job: str, table: str, change: changes.Change) -> DataFrame:
    """Writes a purge of a table with unique ids, with the number of deleted ids beside it."""
    run = new_run_dir(spark, job)
    state = persist(spark, location, job, table, change, run=run)
    deleted = read_table(spark, table, location).count() - state.count()
    write_table(spark.createDataFrame([(deleted,)], "deleted_ids BIGINT").coalesce(1), f"{run}/deleted_count")
    return state


def append_submissions(spark: SparkSession, location: str, as_of: datetime.date = AS_OF) -> DataFrame:
    """Accepts the new links of the request batch into the stored submissions."""
    t = Tables(spark, location)
    subs = t["inputan_link"]
    high = read_high_water(spark, table_path(location, "inputan_link"), subs)
    run = new_run_dir(spark, "append_submissions")
    change = changes.append_submissions(subs, t["submission_batch"], as_of, high, materialize=materializer(spark, run))
    return persist(spark, location, "append_submissions", "inputan_link", change, run=run)


def update_submissions(spark: SparkSession, location: str, as_of: datetime.date = AS_OF) -> DataFrame:
    """Applies the edit requests of the batch to the stored submissions."""
    t = Tables(spark, location)
    run = new_run_dir(spark, "update_submissions")
    change = changes.update_submissions(t["inputan_link"], t["submission_batch"], as_of, materializer(spark, run))
    return persist(spark, location, "update_submissions", "inputan_link", change, run=run)


def purge_orphan_submissions(spark: SparkSession, location: str) -> DataFrame:
    """Deletes submissions whose submitter has no user row; the number of deleted ids is written beside."""
    t = Tables(spark, location)
    change = changes.keep_records(t["inputan_link"], t["app_user"], "user_input", "userid")
    return persist_purge(spark, location, "purge_orphan_submissions", "inputan_link", change)


def purge_orphan_posts(spark: SparkSession, location: str) -> DataFrame:
    """Deletes measured posts whose submission is gone once submissions without a user row are purged."""
    t = Tables(spark, location)
    subs = changes.keep_records(t["inputan_link"], t["app_user"], "user_input", "userid").state
    change = changes.keep_records(t["monitoring_link"], subs.select(F.col("id").alias("sub_id")), "id", "sub_id")
    return persist_purge(spark, location, "purge_orphan_posts", "monitoring_link", change)


def capture_to_monitoring(spark: SparkSession, location: str) -> DataFrame:
    """Reconciles captures per link, scores them and upserts measured posts by submission id.

    Failed captures are written beside the new state with their errors.
    """
    t = Tables(spark, location)
    captures = t["fetch_capture"]
    run = new_run_dir(spark, "capture_to_monitoring")
    # Records are chosen once and persisted; the upsert and the failed captures both read them.
    reconciled = materializer(spark, run, "reconciled")(reconcile_auto(captures))
    change = changes.build_monitoring(
        t["monitoring_link"], captures, t["inputan_link"], materializer(spark, run, "updates"), reconciled
    )
    failed = reconciled.where(~F.col("ok")).select("url", "error")
    return persist(spark, location, "capture_to_monitoring", "monitoring_link", change, {"failed_captures": failed}, run=run)


def delete_orphan_sub_menus(spark: SparkSession, location: str) -> DataFrame:
    """Deletes level-2 menus whose level-1 parent no longer exists (children are not removed)."""
    t = Tables(spark, location)
    level2 = t["sub_role_menu"]
    parents = t["role_menu"].select("menu_id").distinct()
    keys = level2.join(parents, "menu_id", "left_anti").select("menu_id", "sub_menu_id")
    change = changes.delete_records(level2, keys, ["menu_id", "sub_menu_id"])
    return persist(spark, location, "delete_orphan_sub_menus", "sub_role_menu", change)


def delete_orphan_team_members(spark: SparkSession, location: str) -> DataFrame:
    """Deletes team members whose user id has no user row; keys that named no row are reported."""
    t = Tables(spark, location)
    team = t["team"]
    known = t["app_user"].select(F.col("userid")).distinct()
    keys = team.join(known, "userid", "left_anti").select("id")
    change = changes.delete_records(team, keys, ["id"])
    return persist(spark, location, "delete_orphan_team_members", "team", change).select("id", "userid", "username")


def delete_stale_users(spark: SparkSession, location: str) -> DataFrame:
    """Deletes accounts created before 2024 that never logged in, with every row of such a user id."""
    users = Tables(spark, location)["app_user"]
    stale = users.where(
        F.col("lastlogin").isNull() & (F.col("crtdate") < F.lit(datetime.datetime(2024, 1, 1)).cast("timestamp_ntz"))
    ).select("userid")
    change = changes.delete_records(users, stale, ["userid"])
    return persist(spark, location, "delete_stale_users", "app_user", change).select("userid", "username")


def delete_undated_activities(spark: SparkSession, location: str) -> DataFrame:
    """Deletes activities without a date; keys that named no row are reported."""
    activities = Tables(spark, location)["kegiatan"]
    keys = activities.where(F.col("tgl_kegiatan").isNull()).select("id")
    change = changes.delete_records(activities, keys, ["id"])
    return persist(spark, location, "delete_undated_activities", "kegiatan", change).select("id", "kegiatan", "tgl_kegiatan")


def record_logouts(spark: SparkSession, location: str) -> DataFrame:
    """Stamps each user's last login with the time of their latest request."""
    t = Tables(spark, location)
    users = t["app_user"]
    latest = t["submission_batch"].groupBy(F.col("actor").alias("userid")).agg(
        F.max("received_at").alias("_seen")
    )
    joined = users.join(latest, "userid", "left")
    state = joined.select(
        *[
            F.coalesce(F.col("_seen"), F.col("lastlogin")).alias(c) if c == "lastlogin" else F.col(c)
            for c in users.columns
        ]
    )
    change = changes.Change(state, latest.where(F.lit(False)).select(F.lit(None).cast("bigint").alias("seq")))
    return persist(spark, location, "record_logouts", "app_user", change).select("userid", "lastlogin")


# What a user may change of their own row.
PROFILE_COLUMNS = (
    "username", "no_hp", "tanggal_lahir", "kd_cabang", "jenis_kelamin", "alamat", "kecamatan", "desa", "file", "provinsi",
    "kota",
)


def update_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Applies users' own profile updates, stamping each changed row with the user and the time of the request."""
    t = Tables(spark, location)
    requests = t["profile_batch"].withColumns({"upduser": F.col("userid"), "upddate": F.col("received_at")})
    change = changes.update_records(t["app_user"], requests, ["userid"], overwrite=[*PROFILE_COLUMNS, "upduser", "upddate"])
    return persist(spark, location, "update_profiles", "app_user", change)


def add_activities(spark: SparkSession, location: str) -> DataFrame:
    """Inserts the new activities of the request batch, with the names of their photos."""
    t = Tables(spark, location)
    activities = t["kegiatan"]
    requests = t["kegiatan_batch"].where(F.col("id").isNull()).dropDuplicates(["seq"])
    high = read_high_water(spark, table_path(location, "kegiatan"), activities)
    change = changes.append_records(activities, requests, id_column="id", high_water=high)
    return persist(spark, location, "add_activities", "kegiatan", change)


def update_activities(spark: SparkSession, location: str) -> DataFrame:
    """Applies the activity edits of the request batch; a photo stays when its edit names none."""
    t = Tables(spark, location)
    edits = t["kegiatan_batch"].where(F.col("id").isNotNull())
    change = changes.update_records(
        t["kegiatan"],
        edits,
        key=["id"],
        overwrite=["kegiatan", "tgl_kegiatan", "alamat", "keterangan"],
        keep_if_null=["file1", "file2", "file3"],
    )
    return persist(spark, location, "update_activities", "kegiatan", change)


def standardize_user_regions(spark: SparkSession, location: str) -> DataFrame:
    """Brings users' addresses to the spelling of the code lists; lists the columns whose value no list knows."""
    t = Tables(spark, location)
    users = t["app_user"]
    run = new_run_dir(spark, "standardize_user_regions")
    marked = materializer(spark, run, "marked")(changes.standardize_regions(users, t["parameter"]))
    write_table(changes.unmatched_values(marked), f"{run}/unmatched_values")
    persist_state(spark, location, run, "app_user", marked.select(*users.columns))
    return marked.select("userid", "username", *changes.REGION_COLUMNS, "unmatched")


def merge_duplicate_submissions(spark: SparkSession, location: str) -> DataFrame:
    """Makes one submission of those that hold one link, with one measured post; writes both next states.

    ``merged_ids`` lists each removed id with the one that stays.
    """
    t = Tables(spark, location)
    subs, posts = t["inputan_link"], t["monitoring_link"]
    run = new_run_dir(spark, "merge_duplicate_submissions")
    groups = materializer(spark, run, "groups")(changes.duplicate_groups(subs))
    write_table(groups.where("id <> survivor"), f"{run}/merged_ids")
    merged = materializer(spark, run, "submissions")(changes.merged_submissions(subs, posts, groups))
    persist_state(spark, location, run, "inputan_link", merged.select(*subs.columns))
    persist_state(spark, location, run, "monitoring_link", changes.merged_posts(posts, groups, merged))
    return merged
