"""Paged listings, page counts, key lookups and full master-table listings.

A page is a top-k with an offset: Spark keeps the best ``offset + per_page`` rows per partition
(TakeOrderedAndProject) instead of sorting the whole table, so the cost grows with the page number, not the
table. Full extracts belong in ``export_records`` rather than in deep pages.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import date_text, like_pattern, strict_decimal, strip_non_ascii, zero_if_null
from .access import scope_listing
from .reports import user_cities

SUBMISSION_COLUMNS = ("id", "medsos", "tema", "link", "user_input", "tgl_input", "user_update", "tgl_update")
METRICS = ("view", "liked", "comment", "share", "saved", "engagement")


def check_paging(page: int, per_page: int) -> int:
    """The row offset of a page; pages and page sizes start at 1."""
    if per_page <= 0:
        raise ValueError(f"per_page must be positive, got {per_page}")
    if page <= 0:
        raise ValueError(f"page must be positive, got {page}")
    return (page - 1) * per_page


def dimension_filter(c: str, value: str | None) -> Column | None:
    """Case-insensitive equality with the trimmed argument; empty or ``ALL`` in any case turns it off."""
    if value is None:
        return None
    v = value.strip(" ")
    if v == "" or v.upper() == "ALL":
        return None
    return F.upper(F.col(c)) == F.lit(v.upper())


def date_range(c: str, start: datetime.date | None, end: datetime.date | None) -> Column | None:
    """Both bounds inclusive and optional; a null date fails any bound."""
    cond = None
    if start is not None:
        cond = F.col(c) >= F.lit(start)
    if end is not None:
        upper = F.col(c) <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return cond


def search_filter(term: str | None) -> Column | None:
    """Account handle or submitter id contains the term ignoring case, with LIKE wildcards kept."""
    if term is None or term == "":
        return None
    pattern = like_pattern(term)
    return F.lower(F.col("username")).like(pattern) | F.lower(F.col("user_input")).like(pattern)


def apply_all(df: DataFrame, conds: Sequence[Column | None]) -> DataFrame:
    for cond in conds:
        if cond is not None:
            df = df.where(cond)
    return df


def page_of(df: DataFrame, order: Sequence[Column], offset: int, per_page: int) -> DataFrame:
    """Rows at positions ``offset + 1`` to ``offset + per_page`` of the order, with their position."""
    top = df.orderBy(*order).limit(offset + per_page)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("position") > offset)


def page_counts(total: DataFrame, per_page: int) -> DataFrame:
    """``total_data`` from a one-row frame of ``n`` and the number of pages by ceiling division."""
    check_paging(1, per_page)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return total.select(
        n.alias("total_data"),
        ((n + F.lit(per_page - 1)) / F.lit(per_page)).cast("bigint").alias("total_pages"),
    )


def _submissions_in_scope(subs, users, viewer, role, medsos, tema, start, end) -> DataFrame:
    rows = scope_listing(subs, users, viewer, role)
    return apply_all(
        rows,
        [dimension_filter("medsos", medsos), dimension_filter("tema", tema), date_range("tgl_input", start, end)],
    )


def submission_order() -> list[Column]:
    """Newest first (undated first), then by id."""
    return [F.col("tgl_input").desc_nulls_first(), F.col("id").asc()]


def list_submissions(
    subs: DataFrame,
    users: DataFrame,
    viewer: str,
    role: str | None,
    medsos: str | None = None,
    tema: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    page: int = 1,
    per_page: int = 30,
) -> DataFrame:
    """One page of the viewer's submissions, newest first, dates as ``YYYY-MM-DD``."""
    offset = check_paging(page, per_page)
    rows = _submissions_in_scope(subs, users, viewer, role, medsos, tema, start, end)
    paged = page_of(rows, submission_order(), offset, per_page)
    return paged.select(
        "position",
        "id",
        "medsos",
        "tema",
        "link",
        "user_input",
        date_text("tgl_input").alias("tgl_input"),
        "user_update",
        date_text("tgl_update").alias("tgl_update"),
    ).orderBy("position")


def submission_page_count(
    subs: DataFrame,
    users: DataFrame,
    viewer: str,
    role: str | None,
    medsos: str | None = None,
    tema: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    per_page: int = 30,
) -> DataFrame:
    """Rows and pages of the viewer's filtered submission listing."""
    rows = _submissions_in_scope(subs, users, viewer, role, medsos, tema, start, end)
    return page_counts(rows.agg(F.count(F.lit(1)).alias("n")), per_page)


def _posts_in_scope(posts, users, viewer, role, medsos, tema, start, end, search) -> DataFrame:
    rows = scope_listing(posts, users, viewer, role)
    return apply_all(
        rows,
        [
            dimension_filter("medsos", medsos),
            dimension_filter("tema", tema),
            date_range("tgl_input", start, end),
            search_filter(search),
        ],
    )


def _with_region(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Every matching user row's city as ``wilayah``; once with a null city when there is none."""
    cities = users.select(F.col("userid").alias("_uid"), F.col("kota").alias("wilayah"))
    return rows.join(cities, rows["user_input"] == cities["_uid"], "left").drop("_uid")


def monitoring_columns(list_form: bool) -> list[Column]:
    """Display columns of a measured post: formatted date, metrics as text or ``'0'``.

    The list form strips non-ASCII characters from the title and adds the region.
    """
    title = strip_non_ascii("title") if list_form else F.col("title")
    cols = [
        F.col("id"),
        F.col("medsos"),
        F.col("tema"),
        date_text("tgl_input").alias("tgl_input"),
        F.col("user_input"),
        F.col("link"),
        F.col("username"),
        title.alias("title"),
        *[zero_if_null(m).alias(m) for m in METRICS],
        F.col("video_id"),
    ]
    if list_form:
        cols.append(F.col("wilayah"))
    return cols


def list_monitored(
    posts: DataFrame,
    users: DataFrame,
    viewer: str,
    role: str | None,
    medsos: str | None = None,
    tema: str | None = None,
    wilayah: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    search: str | None = None,
    page: int = 1,
    per_page: int = 10,
) -> DataFrame:
    """One page of measured posts ranked by engagement, with region and ASCII-only titles.

    A post appears once per matching user row. Rows of one post are adjacent in the order (id is unique and
    only the region follows it), so without a region filter the best ``offset + per_page`` posts are chosen
    before the user join, which then touches only those posts.
    """
    offset = check_paging(page, per_page)
    rows = _posts_in_scope(posts, users, viewer, role, medsos, tema, start, end, search)
    rows = rows.withColumn("_eng", F.coalesce(strict_decimal("engagement"), F.lit(0).cast("decimal(28,10)")))
    post_order = [
        F.col("_eng").desc(),
        F.col("tgl_input").desc_nulls_first(),
        F.col("medsos").asc_nulls_last(),
        F.col("id").asc(),
    ]
    region = dimension_filter("wilayah", wilayah)
    if region is None:
        rows = rows.orderBy(*post_order).limit(offset + per_page)
    joined = _with_region(rows, users)
    if region is not None:
        joined = joined.where(region)
    paged = page_of(joined, [*post_order, F.col("wilayah").asc_nulls_last()], offset, per_page)
    return paged.select("position", *monitoring_columns(list_form=True)).orderBy("position")


def monitored_page_count(
    posts: DataFrame,
    users: DataFrame,
    viewer: str,
    role: str | None,
    medsos: str | None = None,
    tema: str | None = None,
    wilayah: str | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    search: str | None = None,
    per_page: int = 10,
) -> DataFrame:
    """Rows and pages of the monitoring listing, counting a post once per matching user row.

    Posts are counted per submitter first and weighted by the submitter's user rows, so the join sees one
    row per submitter instead of one per post.
    """
    rows = _posts_in_scope(posts, users, viewer, role, medsos, tema, start, end, search)
    per_user = rows.groupBy("user_input").agg(F.count(F.lit(1)).alias("c"))
    cities = user_cities(users)
    joined = per_user.join(cities, per_user["user_input"] == cities["userid"], "left")
    region = dimension_filter("kota", wilayah)
    if region is not None:
        joined = joined.where(region)
    total = joined.agg(F.sum(F.col("c") * F.coalesce(F.col("n_users"), F.lit(1))).alias("n"))
    return page_counts(total, per_page)


def monitoring_records(posts: DataFrame, users: DataFrame, viewer: str, role: str | None) -> DataFrame:
    """Every row of the viewer's monitoring listing, unpaged and unordered, in list form."""
    rows = scope_listing(posts, users, viewer, role)
    return _with_region(rows, users).select(*monitoring_columns(list_form=True))


def lookup_by_key(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` named by a table of keys; ``found`` is false (and the rest null) for a missing key."""
    wanted = keys.where(F.col(on).isNotNull()).select(on).distinct()
    marked = df.withColumn("_found", F.lit(True))
    joined = wanted.join(marked, on, "left")
    return joined.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def submission_detail(subs: DataFrame, keys: DataFrame) -> DataFrame:
    """Submissions named by a table of ids, dates as text, flagging missing ids."""
    found = lookup_by_key(subs, keys, "id")
    return found.select(
        "id",
        "found",
        "medsos",
        "tema",
        "link",
        "user_input",
        date_text("tgl_input").alias("tgl_input"),
        "user_update",
        date_text("tgl_update").alias("tgl_update"),
    )


def monitored_detail(posts: DataFrame, keys: DataFrame) -> DataFrame:
    """Measured posts named by a table of ids in detail form (title unchanged, no region).

    Metrics show ``'0'`` for a null value of a found post; everything but id and found is null for a missing id.
    """
    found = lookup_by_key(posts, keys, "id")
    return found.select(
        "id",
        "found",
        "medsos",
        "tema",
        date_text("tgl_input").alias("tgl_input"),
        "user_input",
        "link",
        "username",
        "title",
        *[F.when(F.col("found"), zero_if_null(m)).alias(m) for m in METRICS],
        "video_id",
    )


def list_users(users: DataFrame) -> DataFrame:
    """Administrator's user listing by name (nulls last), then user id; credentials are never read."""
    return users.select(
        "userid",
        "username",
        "no_hp",
        "tanggal_lahir",
        "jenis_kelamin",
        "alamat",
        "provinsi",
        "kota",
        "kecamatan",
        "desa",
        "roleid",
        "amtfail",
        "lmtfail",
    ).orderBy(F.col("username").asc_nulls_last(), F.col("userid").asc_nulls_last())


def user_profiles(users: DataFrame) -> DataFrame:
    """Profile view of every user with the birth date as text."""
    return users.select(
        "userid",
        "username",
        "amtfail",
        "lmtfail",
        "no_hp",
        date_text("tanggal_lahir").alias("tanggal_lahir"),
        "jenis_kelamin",
        "alamat",
        "rt",
        "rw",
        "kecamatan",
        "desa",
        "file",
        "provinsi",
        "kota",
    )


def list_roles(roles: DataFrame) -> DataFrame:
    """The role code list: role code and name, as stored."""
    return roles.select("roleid", "rolename")


def newest_first(df: DataFrame) -> DataFrame:
    """A master table with all its columns, highest id first."""
    return df.orderBy(F.col("id").desc())
