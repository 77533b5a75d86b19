"""Bulk table changes: each returns the next state of a table and the rejected requests with a reason.

Plain Parquet tables cannot be updated in place, so a change builds the next state as a new DataFrame
(stored rows, minus deleted or replaced ones, plus new ones) and the caller writes it to a new location.

Requests in a batch carry ``seq`` (request order). New ids are ``high_water + (seq - min_seq + 1)``: unique,
repeatable for the same batch, and computed per row without a global sort. The highest id ever issued is
kept with the table, so a deleted id is never issued again.

Per-key decisions (first request per link, last edit per id) are aggregations; rows are matched back on
(key, seq) or (id, seq), which are unique, so a hot key never lands in one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import link_key, nonempty, video_id
from ..functions.engagement import rate
from .ingest import reconcile_auto
from .joins import edit_requests, new_requests

MISSING_FIELD = "missing_field"
DUPLICATE = "duplicate"
REPEAT_IN_BATCH = "repeat_in_batch"
UNKNOWN_ID = "unknown_id"
SUPERSEDED = "superseded"
CONFLICT = "conflict"
KEY_EXISTS = "key_exists"
NOT_FOUND = "not_found"


@dataclass
class Change:
    """The next table state, the rejected requests and the new id high-water mark (if ids were issued)."""

    state: DataFrame
    rejected: DataFrame
    high_water: int | None = None
    extra: dict = field(default_factory=dict)


def _missing(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | nonempty(c).isNull()
    return cond


def issue_ids(batch: DataFrame, high_water: int, span_of: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Adds ``new_id`` from ``seq``; returns the frame and the new high-water mark.

    The seq range is read from ``span_of`` (default ``batch``): passing the raw requests avoids running the
    acceptance joins twice, at the cost of gaps in the ids.
    """
    span = (span_of if span_of is not None else batch).agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if span is None or span["lo"] is None:
        return batch.withColumn("new_id", F.lit(None).cast("bigint")), high_water
    shift = high_water - span["lo"] + 1
    return batch.withColumn("new_id", F.col("seq") + F.lit(shift)), high_water + span["hi"] - span["lo"] + 1


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row with the lowest ``order`` values per key, matched back on (key, seq)."""
    firsts = rows.groupBy(key).agg(F.min_by(F.col("seq"), F.struct(*order)).alias("_first_seq"))
    return rows.join(
        firsts, (rows[key] == firsts[key]) & (rows["seq"] == firsts["_first_seq"]), "left_semi"
    )


def _as_is(df: DataFrame) -> DataFrame:
    return df


def append_submissions(
    subs: DataFrame,
    batch: DataFrame,
    as_of: datetime.date,
    high_water: int,
    order: Sequence[str] = ("seq",),
    materialize: Callable[[DataFrame], DataFrame] = _as_is,
) -> Change:
    """Accepts new links from a request batch: complete rows whose link key nobody holds yet.

    A row is rejected as ``missing_field`` (no medsos or link), ``duplicate`` (a stored row has its key,
    across users, platforms and dates) or ``repeat_in_batch`` (an earlier valid row of the batch has it).
    Accepted rows keep medsos, tema and link as typed and are stamped with the actor and ``as_of``.

    Every request's outcome is decided in one frame; ``materialize`` (for example a write to the run folder
    and a read back) lets the accepted rows and the rejections both come from it without recomputing it.
    """
    requests = new_requests(batch).withColumn("link_key", link_key("link"))
    requests = requests.withColumn("_missing", _missing(["medsos", "link"]))
    # Only stored keys that the batch asks about; a small batch key set is broadcast into the scan.
    asked = requests.where(~F.col("_missing")).select("link_key").distinct()
    held = (
        subs.select(link_key("link").alias("link_key"))
        .join(asked, "link_key", "left_semi")
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    # The first complete request per key; keys a stored row holds reject all their rows anyway, so the
    # winner needs no stored data and the stored table is read only once.
    complete = requests.where(~F.col("_missing"))
    firsts = complete.groupBy("link_key").agg(F.min_by(F.col("seq"), F.struct(*order)).alias("seq"))
    marked = requests.join(held, "link_key", "left").join(
        firsts.withColumn("_first", F.lit(True)), ["link_key", "seq"], "left"
    )
    reason = (
        F.when(F.col("_missing"), F.lit(MISSING_FIELD))
        .when(F.col("_held"), F.lit(DUPLICATE))
        .when(F.col("_first").isNull(), F.lit(REPEAT_IN_BATCH))
    )
    decided, new_high = issue_ids(
        marked.select("seq", "actor", "medsos", "tema", "link", reason.alias("reason")), high_water, span_of=batch
    )
    decided = materialize(decided)
    rows = decided.where(F.col("reason").isNull()).select(
        F.col("new_id").alias("id"),
        "medsos",
        "tema",
        "link",
        F.col("actor").alias("user_input"),
        F.lit(as_of).alias("tgl_input"),
        F.lit(None).cast("string").alias("user_update"),
        F.lit(None).cast("date").alias("tgl_update"),
    )
    rejected = decided.where(F.col("reason").isNotNull()).select("seq", "reason")
    return Change(subs.unionByName(rows), rejected, new_high, {"accepted": rows})


def update_submissions(
    subs: DataFrame,
    batch: DataFrame,
    as_of: datetime.date,
    materialize: Callable[[DataFrame], DataFrame] = _as_is,
) -> Change:
    """Applies edit requests: overwrite medsos, tema and link unless the new link is someone else's.

    Rejections, in order: ``missing_field`` (medsos, link or tema), ``unknown_id``, ``superseded`` (a later
    edit of the same id counts instead), ``conflict`` (another stored row holds the new link key before the
    batch, or an earlier accepted edit of another id takes it). Ownership is not checked. The outcome of
    every edit is decided in one frame, which ``materialize`` may persist before both outputs read it.
    """
    edits = edit_requests(batch).withColumn("link_key", link_key("link"))
    edits = edits.withColumn("_missing", _missing(["medsos", "link", "tema"]))
    complete = edits.where(~F.col("_missing"))
    # The last complete edit per id needs no stored data: edits of unknown ids are rejected either way.
    last = complete.groupBy("id").agg(F.max("seq").alias("seq")).withColumn("_last", F.lit(True))
    # One lookup of the edited ids gives both whether they exist and the link key they hold now.
    stored = subs.select("id", link_key("link").alias("_own_key"))
    known = stored.join(edits.select("id").distinct(), "id", "left_semi").withColumn("_known", F.lit(True))
    # Stored holders of each asked key (keys of last complete edits), counted once.
    asked = complete.join(last, ["id", "seq"], "left_semi").select("link_key").distinct()
    holders = (
        stored.where(F.col("_own_key").isNotNull())
        .join(asked, stored["_own_key"] == asked["link_key"], "left_semi")
        .groupBy(F.col("_own_key").alias("link_key"))
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    marked = edits.join(known, "id", "left").join(last, ["id", "seq"], "left")
    marked = marked.join(holders, "link_key", "left")
    others = F.coalesce(F.col("_holders"), F.lit(0)) - F.when(
        F.col("_own_key") == F.col("link_key"), F.lit(1)
    ).otherwise(F.lit(0))
    # Among edits to a key that no other stored row holds, the lowest seq takes it. A rejected edit blocks no other.
    free = marked.where(F.col("_last").isNotNull() & F.col("_known").isNotNull() & (others == 0))
    firsts = free.groupBy("link_key").agg(F.min("seq").alias("seq")).withColumn("_first", F.lit(True))
    marked = marked.join(firsts, ["link_key", "seq"], "left")
    reason = (
        F.when(F.col("_missing"), F.lit(MISSING_FIELD))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_ID))
        .when(F.col("_last").isNull(), F.lit(SUPERSEDED))
        .when((others > 0) | F.col("_first").isNull(), F.lit(CONFLICT))
    )
    decided = materialize(marked.select("seq", "id", "actor", "medsos", "tema", "link", reason.alias("reason")))
    new_values = decided.where(F.col("reason").isNull()).select(
        "id",
        F.col("medsos").alias("n_medsos"),
        F.col("tema").alias("n_tema"),
        F.col("link").alias("n_link"),
        F.col("actor").alias("n_actor"),
        F.lit(True).alias("_hit"),
    )
    joined = subs.join(new_values, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    state = joined.select(
        "id",
        F.when(hit, F.col("n_medsos")).otherwise(F.col("medsos")).alias("medsos"),
        F.when(hit, F.col("n_tema")).otherwise(F.col("tema")).alias("tema"),
        F.when(hit, F.col("n_link")).otherwise(F.col("link")).alias("link"),
        "user_input",
        "tgl_input",
        F.when(hit, F.col("n_actor")).otherwise(F.col("user_update")).alias("user_update"),
        F.when(hit, F.lit(as_of)).otherwise(F.col("tgl_update")).alias("tgl_update"),
    )
    rejected = decided.where(F.col("reason").isNotNull()).select("seq", "reason")
    return Change(state, rejected)


def check_keys(batch: DataFrame, target: DataFrame, on: Sequence[str], must_exist: bool) -> tuple[DataFrame, DataFrame]:
    """Existence guard on a simple or composite key: (requests that pass, requests that fail).

    With ``must_exist`` a request passes when a stored row has its key (updates, deletes); otherwise when
    none has (inserts).
    """
    keys = target.select(*on).distinct()
    present = batch.join(keys, list(on), "left_semi")
    absent = batch.join(keys, list(on), "left_anti")
    return (present, absent) if must_exist else (absent, present)


def append_records(
    target: DataFrame,
    requests: DataFrame,
    required: Sequence[str] = (),
    key: Sequence[str] = (),
    id_column: str | None = None,
    high_water: int = 0,
    order: Sequence[str] = ("seq",),
) -> Change:
    """Validated insert into a master table.

    ``requests`` has the table's columns (those it lacks are null) plus ``seq``. A request is rejected as
    ``missing_field`` when a required column is null or empty, as ``key_exists`` when a stored row has its
    key, and as ``repeat_in_batch`` when an earlier accepted request has it. With ``id_column`` new ids are
    issued from ``seq``.
    """
    columns = target.columns
    missing = requests.where(_missing(required)) if required else requests.where(F.lit(False))
    valid = requests.where(~_missing(required)) if required else requests
    rejected = missing.select("seq", F.lit(MISSING_FIELD).alias("reason"))
    if key:
        valid, exists = check_keys(valid, target, key, must_exist=False)
        rejected = rejected.unionByName(exists.select("seq", F.lit(KEY_EXISTS).alias("reason")))
        keyed = valid.withColumn("_key", F.to_json(F.struct(*key)))
        winners = first_per_key(keyed, "_key", order).drop("_key")
        repeats = valid.join(winners.select("seq"), "seq", "left_anti")
        rejected = rejected.unionByName(repeats.select("seq", F.lit(REPEAT_IN_BATCH).alias("reason")))
        valid = winners
    new_high = None
    if id_column is not None:
        valid, new_high = issue_ids(valid, high_water)
        valid = valid.withColumn(id_column, F.col("new_id"))
    rows = valid.select(
        *[
            (F.col(c) if c in valid.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c)
            for c in columns
        ]
    )
    return Change(target.unionByName(rows), rejected, new_high)


def update_records(
    target: DataFrame,
    edits: DataFrame,
    key: Sequence[str],
    overwrite: Sequence[str],
    keep_if_null: Sequence[str] = (),
) -> Change:
    """Keyed update: overwritten columns take the edit's value (null included), keep-if-null columns keep the
    stored value when the edit's is null. An edit whose key names no stored row is rejected as ``not_found``;
    the last edit (highest ``seq``) per key counts. Edits equal in ``seq`` are copies of one.
    """
    key = list(key)
    edits = edits.dropDuplicates(["seq"])
    last = edits.groupBy(*key).agg(F.max("seq").alias("seq"))
    counted = edits.join(last, [*key, "seq"], "left_semi")
    found, unknown = check_keys(edits, target, key, must_exist=True)
    not_found = unknown.select("seq", F.lit(NOT_FOUND).alias("reason"))
    superseded = found.join(last, [*key, "seq"], "left_anti")
    changed = list(overwrite) + list(keep_if_null)
    new = counted.select(*key, *[F.col(c).alias(f"_new_{c}") for c in changed], F.lit(True).alias("_hit"))
    joined = target.join(new, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = []
    for c in target.columns:
        if c in overwrite:
            out.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c in keep_if_null:
            out.append(F.when(hit, F.coalesce(F.col(f"_new_{c}"), F.col(c))).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    rejected = not_found.unionByName(superseded.select("seq", F.lit(SUPERSEDED).alias("reason")))
    return Change(joined.select(*out), rejected)


def delete_records(target: DataFrame, keys: DataFrame, on: Sequence[str]) -> Change:
    """Hard delete by key, with no cascade; ``rejected`` lists the keys that named no stored row."""
    on = list(on)
    wanted = keys.select(*on).distinct()
    state = target.join(wanted, on, "left_anti").select(*target.columns)
    _, missing = check_keys(wanted, target, on, must_exist=True)
    return Change(state, missing.withColumn("reason", F.lit(NOT_FOUND)))


def keep_records(target: DataFrame, known: DataFrame, column: str, known_column: str) -> Change:
    """Hard delete of every row whose ``column`` equals no ``known_column``, in one pass over the table.

    Repeated values in ``known`` repeat no rows. A null equals nothing, so its row goes.
    """
    state = target.join(known.select(F.col(known_column).alias("_known")), F.col(column) == F.col("_known"), "left_semi")
    return Change(state, target.where(F.lit(False)).select("id", F.lit(NOT_FOUND).alias("reason")))


def replace_grants(grants: DataFrame, requests: DataFrame) -> Change:
    """Per requesting role, drops every stored grant and stores its distinct checked entries.

    ``requests`` holds ``roleid`` and ``menus`` (a flat list of ``{id, checked}``); nested children are not
    visited. A role whose list is empty or all unchecked loses every grant; roles without a request keep
    their rows exactly, repeats included.
    """
    requesting = requests.select("roleid").distinct()
    kept = grants.join(requesting, "roleid", "left_anti")
    granted = (
        requests.select("roleid", F.explode_outer("menus").alias("m"))
        .where(F.coalesce(F.col("m.checked"), F.lit(False)))
        .select("roleid", F.col("m.id").alias("menu_id"))
        .distinct()
    )
    return Change(kept.unionByName(granted), requests.where(F.lit(False)).select(F.lit(None).cast("bigint").alias("seq")))


def monitoring_updates(subs: DataFrame, records: DataFrame) -> DataFrame:
    """Measured-post rows built from every link's reconciled record, one per matching submission.

    A submission matches a reconciled link when its trimmed, lower-cased link equals the lower-cased url.
    When links differing only in case were captured separately, the one equal to the trimmed link wins,
    then the lowest url.
    """
    # Only what a measured post keeps is matched: descriptions and other long texts would be sorted with every row.
    kept = ("url", "author", "title", "views", "likes", "comments", "shares")
    good = records.where(F.col("ok")).select(*kept, F.lower("url").alias("_ukey"))
    keyed = subs.select(
        "id", "medsos", "tema", "tgl_input", "user_input", "link", link_key("link").alias("_key"),
        F.trim("link").alias("_trimmed"),
    ).where(F.col("_key").isNotNull())
    matched = keyed.join(good, keyed["_key"] == good["_ukey"], "inner")
    preference = F.struct((F.col("url") != F.col("_trimmed")).alias("inexact"), F.col("url"))
    fields = ("id", "medsos", "tema", "tgl_input", "user_input", "link", *kept[1:])
    best = matched.groupBy("id").agg(F.min_by(F.struct(*fields), preference).alias("b"))
    b = {c: F.col(f"b.{c}") for c in fields}
    views, likes, comments, shares = b["views"], b["likes"], b["comments"], b["shares"]
    r = rate(views, likes, comments)
    return best.select(
        b["id"].alias("id"),
        b["medsos"].alias("medsos"),
        b["tema"].alias("tema"),
        b["tgl_input"].alias("tgl_input"),
        b["user_input"].alias("user_input"),
        b["link"].alias("link"),
        b["author"].alias("username"),
        b["title"].alias("title"),
        views.cast("string").alias("view"),
        likes.cast("string").alias("liked"),
        comments.cast("string").alias("comment"),
        shares.cast("string").alias("share"),
        F.when(r.isNotNull(), F.call_function("format_number", r, F.lit("0.00"))).alias("engagement"),
        video_id(b["link"]).alias("video_id"),
    )


def upserted_posts(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Measured posts with each row of ``updates`` in place of the one with its id; ``saved`` keeps its stored value."""
    new = updates.select(*(F.col(c).alias(f"new_{c}") for c in updates.columns))
    joined = posts.join(new, posts["id"] == new["new_id"], "full")
    is_new = F.col("new_id").isNotNull()
    return joined.select(
        *(F.when(is_new, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c != "saved" else F.col(c) for c in posts.columns)
    )


def build_monitoring(
    posts: DataFrame,
    captures: DataFrame,
    subs: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = _as_is,
    reconciled: DataFrame | None = None,
) -> Change:
    """Upserts measured posts by submission id from successful captures; ``saved`` keeps its stored value.

    Stored rows without a successful capture stay as they are. The new rows are computed once (and may be
    persisted by ``materialize``) before they both replace and remove stored rows. ``reconciled`` may pass
    the records already chosen from ``captures``.
    """
    updates = materialize(monitoring_updates(subs, reconciled if reconciled is not None else reconcile_auto(captures)))
    return Change(upserted_posts(posts, updates), updates.where(F.lit(False)).select(F.lit(None).cast("bigint").alias("seq")))


#: Address columns that have a code list of the same name.
REGION_COLUMNS = ("kota", "provinsi", "kecamatan", "desa")


def standardize_regions(users: DataFrame, code_names: DataFrame) -> DataFrame:
    """Users with addresses in the spelling of the code lists, and ``unmatched``: the columns whose value none has.

    Names are compared without case and outer spaces; a value that no list has stays as stored.
    """
    columns = users.columns
    for column in REGION_COLUMNS:
        names = code_names.where(F.col("list_name") == column).select(F.upper(F.trim("nama_value")).alias(f"_{column}"))
        users = users.join(names.distinct(), F.upper(F.trim(column)) == F.col(f"_{column}"), "left")
    unknown = (F.when(F.col(c).isNotNull() & F.col(f"_{c}").isNull(), F.lit(c)) for c in REGION_COLUMNS)
    marked = users.withColumn("unmatched", F.array_compact(F.array(*unknown)))
    return marked.select(
        *(F.coalesce(f"_{c}", c).alias(c) if c in REGION_COLUMNS else F.col(c) for c in columns), "unmatched"
    )


def unmatched_values(marked: DataFrame) -> DataFrame:
    """How many users hold each address value that no code list has."""
    value = F.map_from_arrays(F.array(*map(F.lit, REGION_COLUMNS)), F.array(*REGION_COLUMNS))
    each = marked.select(value.alias("value"), F.explode("unmatched").alias("list_name"))
    return each.groupBy("list_name", F.col("value")[F.col("list_name")].alias("value")).agg(F.count(F.lit(1)).alias("users"))


def duplicate_groups(subs: DataFrame) -> DataFrame:
    """(id, survivor) for all submissions whose link another one has too; the lowest id survives. Blank links are no links."""
    keyed = subs.select("id", link_key("link").alias("key")).where("key <> ''")
    groups = keyed.groupBy("key").agg(F.min("id").alias("survivor"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(groups, "key").select("id", "survivor")


def merged_submissions(subs: DataFrame, posts: DataFrame, groups: DataFrame) -> DataFrame:
    """The surviving submissions, with the number of rows ``merged`` into each and the stored id of its measured post.

    That is the post of the lowest id of the group that has one, so a survivor's own post comes first.
    """
    measured = posts.select(F.col("id").alias("post"))
    of_groups = groups.join(measured, groups["id"] == measured["post"], "left").groupBy(F.col("survivor").alias("_id")).agg(
        (F.count(F.lit(1)) - 1).alias("_merged"), F.min("post").alias("_post")
    )
    kept = subs.join(groups.where("id <> survivor").select("id"), "id", "left_anti")
    known = kept.join(of_groups, kept["id"] == of_groups["_id"], "left").join(measured, kept["id"] == measured["post"], "left")
    return known.select(
        *(kept[c] for c in subs.columns), F.coalesce("_merged", F.lit(0)).alias("merged"), F.coalesce("post", "_post").alias("post_id")
    )


def merged_posts(posts: DataFrame, groups: DataFrame, merged: DataFrame) -> DataFrame:
    """Measured posts after a merge: those of removed ids go, but for one that a survivor without a post takes over."""
    taken = ("medsos", "tema", "tgl_input", "user_input", "link")
    heirs = merged.where("post_id <> id").select("post_id", F.col("id").alias("new_id"), *(F.col(c).alias(f"new_{c}") for c in taken))
    kept = posts.join(groups.where("id <> survivor").select("id"), "id", "left_anti")
    inherited = posts.join(heirs, posts["id"] == heirs["post_id"]).select(
        *(F.col(f"new_{c}").alias(c) if c in ("id", *taken) else F.col(c) for c in posts.columns)
    )
    return kept.select(*posts.columns).unionByName(inherited)
