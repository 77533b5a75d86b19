"""Joins between submissions, measured posts, users and roles.

Link keys can be hot (one link may be submitted very often), so per-key facts are computed with
aggregations, whose partial (map-side) step absorbs a hot key, and rows are matched back on composite keys
that include a unique id or sequence number, which spread evenly over partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import dash_if_missing, date_text, link_key, nonempty
from .access import COORDINATOR_ROLE


def attach_region(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each post paired with every user row of its submitter; once with a null city when there is none."""
    cities = users.select(F.col("userid").alias("_uid"), F.col("kota").alias("wilayah"))
    return posts.join(cities, posts["user_input"] == cities["_uid"], "left").select(
        "id", "user_input", "wilayah"
    )


def lowest_city(users: DataFrame) -> DataFrame:
    """One row per user id with its lowest non-null city."""
    return users.groupBy("userid").agg(F.min("kota").alias("kota"))


def keyed_submissions(subs: DataFrame) -> DataFrame:
    """Stored submissions with their link key; null links have no key and never match."""
    return subs.select(
        link_key("link").alias("link_key"), "id", "user_input", "tgl_input"
    ).where(F.col("link_key").isNotNull())


def first_holder_per_key(subs: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """Per link key: the stored row with the lowest id (its id, submitter and date) and the row count.

    With ``asked`` (a frame of ``link_key``), only those keys are read from the stored table.
    """
    keyed = keyed_submissions(subs)
    if asked is not None:
        keyed = keyed.join(asked.select("link_key").distinct(), "link_key", "left_semi")
    return keyed.groupBy("link_key").agg(
        F.min_by(F.struct("id", "user_input", "tgl_input"), "id").alias("first"),
        F.count(F.lit(1)).alias("holders"),
    )


def two_lowest_holders(subs: DataFrame, asked: DataFrame) -> DataFrame:
    """Per asked link key: the stored rows with the lowest (``first``) and second-lowest (``second``) id.

    The first holder is removed with an anti-join on (key, id), which is unique, so a hot key does not gather
    in one task. The stored rows of the asked keys are one subtree used twice, and the per-key firsts one
    aggregation used twice, so Spark reuses their exchanges instead of reading the table again.
    """
    keyed = keyed_submissions(subs).join(asked.select("link_key").distinct(), "link_key", "left_semi")
    holder = F.struct("id", "user_input", "tgl_input")
    firsts = keyed.groupBy("link_key").agg(F.min_by(holder, "id").alias("first"))
    first_ids = firsts.select("link_key", F.col("first.id").alias("id"))
    seconds = (
        keyed.join(first_ids, ["link_key", "id"], "left_anti")
        .groupBy("link_key")
        .agg(F.min_by(holder, "id").alias("second"))
    )
    return firsts.join(seconds, "link_key", "left")


def _earlier_columns(matched: DataFrame, users: DataFrame) -> DataFrame:
    """The matched row's submitter, the submitter's lowest city and date, with ``-`` when missing."""
    cities = lowest_city(users)
    joined = matched.join(cities, matched["m_user"] == cities["userid"], "left")
    return joined.withColumn("earlier_user", dash_if_missing("m_user")).withColumn(
        "earlier_city", dash_if_missing("kota")
    ).withColumn("earlier_date", F.coalesce(date_text("m_date"), F.lit("-")))


def new_requests(batch: DataFrame) -> DataFrame:
    """Distinct new-link requests (no id); rows equal in ``seq`` are copies of one request."""
    return batch.where(F.col("id").isNull()).dropDuplicates(["seq"])


def edit_requests(batch: DataFrame) -> DataFrame:
    """Distinct edit requests (an id to change)."""
    return batch.where(F.col("id").isNotNull()).dropDuplicates(["seq"])


def find_duplicate_links(batch: DataFrame, subs: DataFrame, users: DataFrame) -> DataFrame:
    """New request links already submitted: the earliest stored holder's id, submitter, city and date."""
    requests = new_requests(batch).where(nonempty("link").isNotNull())
    requests = requests.select("seq", link_key("link").alias("link_key"))
    firsts = first_holder_per_key(subs, requests)
    matched = requests.join(firsts, "link_key", "inner").select(
        "seq",
        F.col("first.id").alias("matched_id"),
        F.col("first.user_input").alias("m_user"),
        F.col("first.tgl_input").alias("m_date"),
    )
    return _earlier_columns(matched, users).select(
        "seq", "matched_id", "earlier_user", "earlier_city", "earlier_date"
    )


def find_edit_conflicts(batch: DataFrame, subs: DataFrame, users: DataFrame) -> DataFrame:
    """Edits whose new link another stored submission already holds: the lowest such id and its details."""
    edits = edit_requests(batch).where(nonempty("link").isNotNull())
    edits = edits.select("seq", "id", link_key("link").alias("link_key"))
    joined = edits.join(two_lowest_holders(subs, edits), "link_key", "inner")
    other = F.when(F.col("first.id") != F.col("id"), F.col("first")).otherwise(F.col("second"))
    matched = joined.select("seq", "id", other.alias("m")).where(F.col("m").isNotNull()).select(
        "seq",
        "id",
        F.col("m.id").alias("matched_id"),
        F.col("m.user_input").alias("m_user"),
        F.col("m.tgl_input").alias("m_date"),
    )
    return _earlier_columns(matched, users).select(
        "seq", "id", "matched_id", "earlier_user", "earlier_city", "earlier_date"
    )


def stored_duplicate_links(subs: DataFrame) -> DataFrame:
    """Link keys held by two or more stored submissions, with their ids ascending.

    The id list of a key is as long as the number of its holders: it is the result, not a working set.
    """
    keyed = keyed_submissions(subs)
    return (
        keyed.groupBy("link_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("id").alias("first_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_rows") >= 2)
    )


def resolve_roles(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Each user's effective role: the stored role if it is a known role (exactly), else ``'user'``.

    The role table is a fixed code list of a handful of rows, so it is broadcast.
    """
    known = roles.select(F.col("roleid").alias("_known")).distinct()
    joined = users.join(F.broadcast(known), users["roleid"] == known["_known"], "left")
    return joined.select("userid", F.coalesce(F.col("_known"), F.lit("user")).alias("role"))


def user_role_labels(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Users with a known role and the label ``<roleid> | <rolename>`` (null when the name is null)."""
    joined = users.join(F.broadcast(roles), "roleid", "inner")
    return joined.select(
        "userid", "username", F.concat(F.col("roleid"), F.lit(" | "), F.col("rolename")).alias("rolename")
    )


def active_regions(subs: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct non-null cities of users who submitted something, sorted in binary order."""
    submitters = subs.select(F.col("user_input").alias("userid")).where(F.col("userid").isNotNull()).distinct()
    return (
        users.join(submitters, "userid", "left_semi")
        .where(F.col("kota").isNotNull())
        .select(F.col("kota").alias("nama_value"))
        .distinct()
        .orderBy("nama_value")
    )


def user_regions(users: DataFrame) -> DataFrame:
    """Distinct (user, city) pairs; a null city is kept."""
    return users.select("userid", F.col("kota").alias("nama_value")).distinct()


def coordinator_visibility(subs: DataFrame, users: DataFrame) -> DataFrame:
    """How many submissions each coordinator's same-city scope shows (exact city match).

    A submitter is visible to a viewer when their sets of cities meet. Submitters are grouped by their set of
    cities (nearly always a single city), so the join pairs viewers with city sets, never with submitters or
    single submissions.
    """
    coordinators = users.where(F.col("roleid") == F.lit(COORDINATOR_ROLE))
    viewer_cities = coordinators.where(F.col("kota").isNotNull()).select("userid", "kota").distinct()
    city_sets = (
        users.where(F.col("kota").isNotNull())
        .groupBy("userid")
        .agg(F.sort_array(F.collect_set("kota")).alias("cities"))
        .withColumn("set_key", F.to_json("cities"))
    )
    per_submitter = subs.groupBy("user_input").agg(F.count(F.lit(1)).alias("n"))
    per_set = (
        per_submitter.join(city_sets, per_submitter["user_input"] == city_sets["userid"], "inner")
        .groupBy("set_key", "cities")
        .agg(F.sum("n").alias("n"))
    )
    set_cities = per_set.select("set_key", F.explode("cities").alias("kota"))
    seen_sets = viewer_cities.join(set_cities, "kota").select("userid", "set_key").distinct()
    counted = (
        seen_sets.join(per_set.select("set_key", "n"), "set_key")
        .groupBy("userid")
        .agg(F.sum("n").alias("visible"))
    )
    viewers = coordinators.groupBy("userid").agg(F.min("kota").alias("kota"))
    out = viewers.join(counted, "userid", "left")
    return out.select(
        "userid", "kota", F.coalesce(F.col("visible"), F.lit(0)).cast("bigint").alias("visible_submissions")
    )


def orphan_submitters(subs: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Submitters of links or posts without a user row, with their submission and post counts."""
    s = subs.groupBy("user_input").agg(F.count(F.lit(1)).alias("submissions"))
    p = posts.groupBy("user_input").agg(F.count(F.lit(1)).alias("posts"))
    both = s.join(p, "user_input", "full").where(F.col("user_input").isNotNull())
    known = users.select(F.col("userid").alias("user_input")).distinct()
    return both.join(known, "user_input", "left_anti").select(
        "user_input",
        F.coalesce(F.col("submissions"), F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts"),
    )


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """User ids held by two or more user rows, with their distinct cities in binary order."""
    return (
        users.groupBy("userid")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("kota")).alias("kotas"))
        .where(F.col("n_rows") >= 2)
    )
