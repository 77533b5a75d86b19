"""Monthly dashboard reports over measured posts and submissions.

Reports that attach the submitter's city count a post once per matching user row (a submitter with two user
rows counts twice; a post without one counts once with a null city). Joining every post to the users would
shuffle the largest table on a skewed key (one busy creator submits a tenth of everything), so each report
first aggregates posts per submitter and grouping key and joins those partial sums to the user rows.
Measures are exact: counters are integer sums and engagement an exact decimal sum with its count.

A null theme is a group of its own. It is labelled after grouping, so a stored theme ``0`` stays apart from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import (
    in_month,
    mean_as_double,
    mean_half_up_2,
    month_start,
    round_2,
    strict_decimal,
    strict_long,
)
from ..functions.engagement import level_of, stored_raw_rate
from .access import COORDINATOR_ROLE, scope_dashboard_own, viewer_city

COUNTERS = ("view", "liked", "comment", "share", "saved")
TOTALS = tuple(f"total_{c}" for c in COUNTERS)
UNLABELLED_THEME = "0"


def theme_label(c: str = "tema") -> Column:
    """The theme as shown: ``'0'`` for null. Group by the stored theme first."""
    return F.coalesce(F.col(c), F.lit(UNLABELLED_THEME))


def post_partials(posts: DataFrame, keys: Sequence[Column | str], counters: bool) -> DataFrame:
    """Per submitter and key: row and link counts, exact engagement sum and count, optionally counter sums."""
    eng = strict_decimal("engagement")
    measures = [
        F.count(F.lit(1)).alias("p_rows"),
        F.count("link").alias("p_links"),
        F.sum(eng).alias("p_eng"),
        F.count(eng).alias("p_eng_n"),
    ]
    if counters:
        measures += [F.sum(strict_long(c, c)).alias(f"p_{c}") for c in COUNTERS]
    return posts.groupBy("user_input", *keys).agg(*measures)


def user_cities(users: DataFrame) -> DataFrame:
    """One row per (userid, kota) with the number of user rows holding it."""
    return users.groupBy("userid", "kota").agg(F.count(F.lit(1)).alias("n_users"))


def with_cities(partials: DataFrame, users: DataFrame) -> DataFrame:
    """The partial sums once for every user row of their submitter, with its city; once without a city if there is none."""
    cities = users.select("userid", "kota")
    return partials.join(cities, partials["user_input"] == cities["userid"], "left").drop("userid")


def summed_measures(counters: bool) -> list[Column]:
    """Final sums of the partial sums."""
    out = [
        F.sum("p_rows").alias("rows"),
        F.sum("p_links").alias("links"),
        F.sum("p_eng").alias("eng_sum"),
        F.sum("p_eng_n").alias("eng_n"),
    ]
    if counters:
        out += [F.sum(f"p_{c}").alias(f"s_{c}") for c in COUNTERS]
    return out


def counter_totals() -> list[Column]:
    return [F.coalesce(F.col(f"s_{c}"), F.lit(0)).cast("bigint").alias(f"total_{c}") for c in COUNTERS]


def region_filter(region: str | None, all_ignores_case: bool, empty_is_all: bool) -> Column | None:
    """Keeps rows whose city equals the region ignoring case; ``ALL`` (and maybe empty) turns it off."""
    if region is None:
        return None
    if region == "" and empty_is_all:
        return None
    if region == "ALL" or (all_ignores_case and region.upper() == "ALL"):
        return None
    return F.upper(F.col("kota")) == F.lit(region.upper())


def _filtered(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


def theme_engagement(
    posts: DataFrame,
    users: DataFrame,
    viewer: str,
    role: str | None,
    year: int,
    month: int,
    region: str | None = None,
) -> DataFrame:
    """Average stored engagement (half up to two places) and post count per theme, for one month.

    Admins (padded role 00 or 01) see every post, anyone else only their own. Sorted by engagement, highest
    first.
    """
    rows = scope_dashboard_own(posts.where(in_month("tgl_input", year, month)), viewer, role)
    parts = with_cities(post_partials(rows, ["tema"], counters=False), users)
    parts = _filtered(parts, region_filter(region, all_ignores_case=False, empty_is_all=True))
    return (
        parts.groupBy("tema")
        .agg(*summed_measures(counters=False))
        .select(
            theme_label().alias("tema"),
            mean_half_up_2(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
            F.col("rows").cast("bigint").alias("total_content"),
        )
        .orderBy(F.col("engagement").desc(), F.col("tema").asc())
    )


def creator_theme_engagement(posts: DataFrame, users: DataFrame, year: int, month: int) -> DataFrame:
    """The theme dashboard of every submitter at once, each over their own posts of the month."""
    rows = posts.where(in_month("tgl_input", year, month))
    parts = with_cities(post_partials(rows, ["tema"], counters=False), users)
    return parts.groupBy("user_input", "tema").agg(*summed_measures(counters=False)).select(
        "user_input",
        theme_label().alias("tema"),
        mean_half_up_2(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
        F.col("rows").cast("bigint").alias("total_content"),
    )


def monthly_theme_trend(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Theme engagement of every calendar month at once, as an admin sees it."""
    return theme_trend_of(monthly_theme_partials(posts), users)


def monthly_theme_partials(posts: DataFrame) -> DataFrame:
    """Exact sums per submitter, month and theme. Those of several sets of posts can simply be put together."""
    rows = posts.where(F.col("tgl_input").isNotNull())
    return post_partials(rows, [month_start("tgl_input").alias("month"), "tema"], counters=False)


def theme_trend_of(partials: DataFrame, users: DataFrame) -> DataFrame:
    """The monthly theme trend from the sums of ``monthly_theme_partials``."""
    parts = with_cities(partials, users)
    return parts.groupBy("month", "tema").agg(*summed_measures(counters=False)).select(
        "month",
        theme_label().alias("tema"),
        mean_half_up_2(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
        F.col("rows").cast("bigint").alias("total_content"),
    )


def _overview_columns() -> list[Column]:
    return [
        F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("total_konten"),
        *counter_totals(),
        mean_as_double(F.col("eng_sum"), F.col("eng_n")).alias("avg_engagement"),
    ]


def campaign_overview(
    posts: DataFrame,
    users: DataFrame,
    viewer: str,
    role: str | None,
    year: int,
    month: int,
    region: str = "ALL",
) -> DataFrame:
    """One row of the month's totals: linked posts, counter sums and average engagement; zeros when empty.

    A coordinator with a city is locked to it, whatever region is asked for.
    """
    if role is not None and role.zfill(2) == COORDINATOR_ROLE:
        own = viewer_city(users, viewer)
        if own is not None:
            region = own
    rows = posts.where(in_month("tgl_input", year, month))
    parts = with_cities(post_partials(rows, [], counters=True), users)
    parts = _filtered(parts, region_filter(region, all_ignores_case=False, empty_is_all=False))
    return parts.agg(*summed_measures(counters=True)).select(*_overview_columns())


def city_monthly_overview(posts: DataFrame, users: DataFrame) -> DataFrame:
    """The overview for every (month, upper-cased city), as a coordinator of that city sees it."""
    rows = posts.where(F.col("tgl_input").isNotNull())
    parts = with_cities(post_partials(rows, [month_start("tgl_input").alias("month")], counters=True), users)
    return (
        parts.withColumn("city", F.upper("kota"))
        .groupBy("month", "city")
        .agg(*summed_measures(counters=True))
        .select("month", "city", *_overview_columns())
    )


def coordinator_overview(posts: DataFrame, users: DataFrame, year: int, month: int) -> DataFrame:
    """The month's overview for every coordinator at once, each locked to their own city (ignoring case)."""
    coordinators = (
        users.where((F.col("roleid") == F.lit(COORDINATOR_ROLE)) & F.col("kota").isNotNull())
        .groupBy("userid")
        .agg(F.min("kota").alias("kota"))
    )
    rows = posts.where(in_month("tgl_input", year, month))
    parts = with_cities(post_partials(rows, [], counters=True), users)
    by_city = (
        parts.where(F.col("kota").isNotNull())
        .withColumn("city_key", F.upper("kota"))
        .groupBy("city_key")
        .agg(*summed_measures(counters=True))
    )
    joined = coordinators.join(by_city, F.upper(coordinators["kota"]) == by_city["city_key"], "left")
    return joined.select("userid", "kota", *_overview_columns())


def region_content_stats(
    posts: DataFrame,
    users: DataFrame,
    viewer: str,
    role: str | None,
    year: int,
    month: int,
    region: str = "ALL",
) -> DataFrame:
    """Per (city as stored, account): linked posts, counter totals and unrounded average engagement.

    A coordinator gets their own city's report, whatever region is asked for, and without a city none at all.
    """
    if role is not None and role.zfill(2) == COORDINATOR_ROLE:
        region = viewer_city(users, viewer)
        if not region:
            raise NoRegion(f"coordinator {viewer} has no city, so there is no region report for them")
    stats = city_account_stats(
        _filtered(_account_stats(posts, users, year, month), region_filter(region, all_ignores_case=True, empty_is_all=False))
    )
    return stats.orderBy(F.col("engagement").desc(), F.col("wilayah").asc_nulls_last(), F.col("username").asc_nulls_last())


class NoRegion(ValueError):
    """A region report was asked for by a coordinator without a city."""


def city_account_stats(parts: DataFrame) -> DataFrame:
    """The region report's rows from sums that have their cities."""
    return parts.groupBy(F.col("kota").alias("wilayah"), "username").agg(*summed_measures(counters=True)).select(
        "wilayah",
        "username",
        F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("total_konten"),
        *counter_totals(),
        mean_as_double(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
    )


def coordinator_cities(users: DataFrame) -> DataFrame:
    """Each coordinator's user id with their lowest city, null if they have none."""
    city = F.min(F.when(F.col("kota") != "", F.col("kota"))).alias("kota")
    return users.where(F.col("roleid") == F.lit(COORDINATOR_ROLE)).groupBy("userid").agg(city)


def coordinator_region_reports(posts: DataFrame, users: DataFrame, year: int, month: int) -> DataFrame:
    """The region reports of all cities that have a coordinator, told apart by ``region``, the upper-cased city."""
    cities = coordinator_cities(users).select(F.upper("kota").alias("region")).where("region IS NOT NULL").distinct()
    stats = city_account_stats(_account_stats(posts, users, year, month)).withColumn("region", F.upper("wilayah"))
    return stats.join(cities, "region", "left_semi").select(*stats.columns)


def region_report_sizes(users: DataFrame, reports: DataFrame) -> DataFrame:
    """Per coordinator: their city, whether they are refused for lack of one, and the size of their report."""
    sizes = reports.groupBy("region").agg(F.count(F.lit(1)).alias("accounts"), F.sum("total_konten").alias("total_konten"))
    refused = F.col("kota").isNull()
    joined = coordinator_cities(users).join(sizes, F.upper("kota") == F.col("region"), "left")
    of_city = (F.when(~refused, F.coalesce(c, F.lit(0))).alias(c) for c in ("accounts", "total_konten"))
    return joined.select("userid", "kota", refused.alias("refused"), *of_city)


def user_content_stats(posts: DataFrame, year: int, month: int) -> DataFrame:
    """Per (submitter, account): counter totals and unrounded average engagement; no user join."""
    rows = posts.where(in_month("tgl_input", year, month))
    eng = strict_decimal("engagement")
    return (
        rows.groupBy("user_input", "username")
        .agg(
            *[F.sum(strict_long(c, c)).alias(f"s_{c}") for c in COUNTERS],
            F.sum(eng).alias("eng_sum"),
            F.count(eng).alias("eng_n"),
        )
        .select(
            "user_input",
            "username",
            *counter_totals(),
            mean_as_double(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
        )
        .orderBy(F.col("user_input").asc_nulls_last(), F.col("engagement").desc())
    )


def _account_stats(posts: DataFrame, users: DataFrame, year: int, month: int) -> DataFrame:
    rows = posts.where(in_month("tgl_input", year, month))
    return with_cities(post_partials(rows, ["username"], counters=True), users)


def top_accounts(
    posts: DataFrame, users: DataFrame, year: int, month: int, region: str = "ALL", k: int = 10
) -> DataFrame:
    """The month's k accounts with the highest average engagement, one entry per (account, city)."""
    parts = _filtered(
        _account_stats(posts, users, year, month),
        region_filter(region, all_ignores_case=True, empty_is_all=False),
    )
    groups = (
        parts.groupBy("username", F.col("kota").alias("wilayah"))
        .agg(*summed_measures(counters=True))
        .select(
            "username",
            "wilayah",
            mean_as_double(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
            *counter_totals(),
        )
    )
    order = [
        F.col("engagement").desc(),
        F.col("wilayah").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
    ]
    # A global top-k: each partition keeps its best k, so nothing is fully sorted.
    top = groups.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "username", "wilayah", "engagement", *TOTALS
    ).orderBy("rank")


def top_accounts_per_city(posts: DataFrame, users: DataFrame, year: int, month: int, k: int = 10) -> DataFrame:
    """The k-account leaderboard of every city (as stored) separately; posts without a city are left out."""
    parts = _account_stats(posts, users, year, month).where(F.col("kota").isNotNull())
    groups = parts.groupBy(F.col("kota").alias("wilayah"), "username").agg(
        *summed_measures(counters=True)
    ).select(
        "wilayah",
        "username",
        mean_as_double(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
        F.coalesce(F.col("s_view"), F.lit(0)).cast("bigint").alias("total_view"),
    )
    w = Window.partitionBy("wilayah").orderBy(F.col("engagement").desc(), F.col("username").asc_nulls_last())
    return (
        groups.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("wilayah", "rank", "username", "engagement", "total_view")
    )


def task_progress(subs: DataFrame, users: DataFrame, year: int, month: int, quota: int = 7) -> DataFrame:
    """Every user's submissions in the month against a quota; idle users get 0."""
    counts = (
        subs.where(in_month("tgl_input", year, month))
        .groupBy("user_input")
        .agg(F.count(F.lit(1)).alias("total_tasks"))
    )
    people = users.select("userid").distinct()
    joined = people.join(counts, people["userid"] == counts["user_input"], "left")
    return _progress_columns(joined.withColumn("total_tasks", F.coalesce("total_tasks", F.lit(0))), quota, [])


def _progress_columns(df: DataFrame, quota: int, extra: list[str]) -> DataFrame:
    total = F.col("total_tasks").cast("bigint")
    if quota > 0:
        pct = round_2((total.cast("double") / F.lit(float(quota))) * F.lit(100.0))
    else:
        pct = F.lit(0.0)
    return df.select(
        "userid",
        *extra,
        total.alias("total_tasks"),
        F.lit(quota).cast("int").alias("required_tasks"),
        (total >= F.lit(quota)).alias("is_completed"),
        pct.alias("percentage"),
    )


def monthly_task_progress(subs: DataFrame, users: DataFrame, quota: int = 7) -> DataFrame:
    """Quota progress of every user in every month from the first to the last dated submission."""
    dated = subs.where(F.col("tgl_input").isNotNull())
    span = dated.agg(F.min("tgl_input").alias("lo"), F.max("tgl_input").alias("hi")).first()
    people = users.select("userid").distinct()
    if span is None or span["lo"] is None:
        empty = people.withColumn("month", F.lit(None).cast("date")).withColumn("total_tasks", F.lit(0)).where(F.lit(False))
        return _progress_columns(empty, quota, ["month"])
    months = F.sequence(
        F.trunc(F.lit(span["lo"]), "month"), F.trunc(F.lit(span["hi"]), "month"), F.expr("INTERVAL 1 MONTH")
    )
    grid = people.select("userid", F.explode(months).alias("month"))
    counts = dated.groupBy("user_input", month_start("tgl_input").alias("month")).agg(
        F.count(F.lit(1)).alias("total_tasks")
    )
    joined = grid.join(
        counts,
        (grid["userid"] == counts["user_input"]) & (grid["month"] == counts["month"]),
        "left",
    ).select(grid["userid"], grid["month"], F.coalesce(counts["total_tasks"], F.lit(0)).alias("total_tasks"))
    return _progress_columns(joined, quota, ["month"])


def engagement_level_mix(posts: DataFrame) -> DataFrame:
    """Posts per month and engagement level recomputed from the stored counters."""
    raw = stored_raw_rate("view", "liked", "comment")
    return posts.groupBy(
        month_start("tgl_input").alias("month"),
        F.coalesce(level_of(raw), F.lit("unscored")).alias("level"),
    ).agg(F.count(F.lit(1)).alias("posts"))


def approx_distinct_accounts(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct accounts and exact posts per (month, theme), from a DataSketches HLL sketch.

    A sketch keeps exact hash coupons until it holds a few thousand of them, so small groups are counted
    exactly; beyond that 2^14 buckets give about 0.8% relative error. Sketches can also be stored and merged.
    """
    # A sketch leaves out the empty text, which is a name like any other here.
    name = F.concat(F.lit("@"), F.col("username"))
    return (
        posts.where(F.col("tgl_input").isNotNull())
        .groupBy(month_start("tgl_input").alias("month"), "tema")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(name, F.lit(lg_config_k))).alias("accounts"),
            F.count(F.lit(1)).alias("posts"),
        )
        .withColumn("tema", theme_label())
    )


def approx_engagement_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stored engagement per theme (actual stored values)."""
    eng = strict_decimal("engagement")
    return (
        posts.select("tema", eng.alias("eng"))
        .where(F.col("eng").isNotNull())
        .groupBy("tema")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("eng", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            theme_label().alias("tema"),
            "n",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
        )
    )


def platform_engagement(posts: DataFrame) -> DataFrame:
    """Per month and platform (medsos trimmed of spaces and lower-cased): posts, counter totals and the
    unrounded exact mean of stored engagement. A post's platform is its own, so no user join is needed."""
    eng = strict_decimal("engagement")
    return (
        posts.where(F.col("tgl_input").isNotNull())
        .groupBy(month_start("tgl_input").alias("month"), F.lower(F.trim("medsos")).alias("platform"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            *[F.sum(strict_long(c, c)).alias(f"s_{c}") for c in COUNTERS],
            F.sum(eng).alias("eng_sum"),
            F.count(eng).alias("eng_n"),
        )
        .select(
            "month",
            "platform",
            F.col("posts").cast("bigint").alias("posts"),
            *counter_totals(),
            mean_as_double(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
        )
    )


def engagement_by_submitter_city(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly engagement per theme and submitter's city, all texts as stored and nulls as groups of their own."""
    parts = with_cities(monthly_theme_partials(posts), users)
    return parts.groupBy("month", "tema", "kota").agg(*summed_measures(counters=False)).select(
        "month",
        "tema",
        "kota",
        mean_half_up_2(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
        F.col("rows").cast("bigint").alias("total_content"),
    )


def months_between(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def creator_retention(subs: DataFrame) -> DataFrame:
    """How many creators of each starting month submit again in each month after it, up to the latest month of all."""
    rows = subs.where(F.col("user_input").isNotNull() & F.col("tgl_input").isNotNull())
    months = rows.select("user_input", month_start("tgl_input").alias("month")).distinct()
    # A creator's months are few, whatever the number of their submissions.
    creators = months.groupBy("user_input").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = (
        creators.select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", months_between(F.col("month"), F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    latest = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    sizes = active.where("months_since = 0").select("cohort", F.col("active").alias("cohort_size"))
    every = F.explode(F.sequence(F.lit(0), months_between(latest, F.col("cohort")))).alias("months_since")
    grid = sizes.select("cohort", "cohort_size", every)
    return grid.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "cohort_size", F.coalesce("active", F.lit(0)).alias("active")
    )


def post_mart(subs: DataFrame, valid_posts: DataFrame, users: DataFrame) -> DataFrame:
    """One clean, typed row per submission, with the counters of its measured post where that is valid."""
    cities = users.groupBy(F.col("userid").alias("_user")).agg(F.min(F.upper(F.trim("kota"))).alias("city"))
    counters = zip(("views", "likes", "comments", "shares", "saves"), COUNTERS)
    posts = valid_posts.select(
        F.col("id").alias("_post"),
        "username",
        *(F.trim(stored).cast("bigint").alias(name) for name, stored in counters),
        F.trim("engagement").cast("double").alias("engagement"),
    )
    rows = subs.join(cities, subs["user_input"] == cities["_user"], "left").join(posts, subs["id"] == posts["_post"], "left")
    return rows.select(
        "id",
        month_start("tgl_input").alias("month"),
        "tgl_input",
        F.lower(F.trim("medsos")).alias("platform"),
        F.upper(F.trim("tema")).alias("theme"),
        "city",
        "user_input",
        F.col("_post").isNotNull().alias("measured"),
        "username", "views", "likes", "comments", "shares", "saves", "engagement",
    )


#: Size of the sketches of accounts: 2^14 hashes, a standard error below 1%. Smaller sets are exact.
SKETCH_BITS = 14


def theme_shared_accounts(posts: DataFrame) -> DataFrame:
    """For each two themes, about how many accounts posted in either and in both.

    The posts are read once into one theta sketch per theme; every pair of themes is then estimated from its two sketches.
    Pairs grow with the list of themes, not with the posts.
    """
    named = posts.select(F.upper(F.trim("tema")).alias("theme"), F.lower("username").alias("account"))
    sketches = named.where("theme IS NOT NULL AND account IS NOT NULL").groupBy("theme").agg(
        F.theta_sketch_agg("account", SKETCH_BITS).alias("sketch")
    )
    a = sketches.select(F.col("theme").alias("theme_a"), F.col("sketch").alias("a"))
    b = sketches.select(F.col("theme").alias("theme_b"), F.col("sketch").alias("b"))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    sizes = {"accounts_a": F.theta_sketch_estimate("a"), "accounts_b": F.theta_sketch_estimate("b")}
    return a.join(b, F.col("theme_a") < F.col("theme_b")).select(
        "theme_a", "theme_b", *(size.alias(name) for name, size in sizes.items()), F.least(both, *sizes.values()).alias("shared")
    )


PLACES = ("provinsi", "kota", "kecamatan", "desa")


def region_drilldown(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each month's totals for all places, and for every province, city, district and village.

    ``level`` is the number of place names that a row is about, from 0 to 4. A missing name is a place of its own. The
    villages are summed first and all levels above are made of their sums.
    """
    rows = posts.where(F.col("tgl_input").isNotNull())
    partials = post_partials(rows, [month_start("tgl_input").alias("month")], counters=True)
    addresses = users.select("userid", *(F.upper(F.trim(place)).alias(place) for place in PLACES))
    placed = partials.join(addresses, partials["user_input"] == addresses["userid"], "left")
    sums = [name for name in partials.columns if name.startswith("p_")]
    villages = placed.groupBy("month", *PLACES).agg(*(F.sum(name).alias(name) for name in sums))
    sets = [("month", *PLACES[:level]) for level in range(len(PLACES) + 1)]
    totals = villages.groupingSets([[F.col(c) for c in names] for names in sets], "month", *PLACES).agg(
        *summed_measures(counters=True), (F.lit(len(PLACES)) - F.bit_count(F.grouping_id())).cast("int").alias("level")
    )
    return totals.select(
        "month",
        "level",
        *PLACES,
        F.col("links").cast("bigint").alias("total_konten"),
        *counter_totals(),
        mean_as_double(F.col("eng_sum"), F.col("eng_n")).alias("engagement"),
    )
