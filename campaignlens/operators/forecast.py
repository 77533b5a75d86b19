"""How many submissions to expect: weekly series per city, smoothed, and judged on weeks the forecast has not seen."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_bounds

CREATOR_ROLE = "02"
#: Weeks of history a forecast is made from, the last of which test it. The first ones only set its starting level.
WEEKS, START_WEEKS, TEST_WEEKS = 60, 8, 8
#: How far the level moves towards each new week. 1 repeats the last week, small weights average over many.
WEIGHTS = (0.03, 0.06, 0.12, 0.25, 0.5, 1.0)


def creator_cities(users: DataFrame) -> DataFrame:
    """(userid, city) of every creator. Of several cities the lowest counts, in upper case without outer spaces."""
    role = F.when(F.length("roleid") < 2, F.lpad("roleid", 2, "0")).otherwise(F.col("roleid"))
    return users.groupBy("userid").agg(
        F.min(F.upper(F.trim("kota"))).alias("city"), F.max(role == F.lit(CREATOR_ROLE)).alias("is_creator")
    ).where("is_creator").drop("is_creator")


def smoothed(series: Column, weight: float) -> Column:
    """``level`` after the last week, and the errors made on the way: summed over test weeks, and over weeks before.

    Each week is forecast as the level that the weeks before it left.
    """
    start = F.aggregate(F.slice(series, 1, START_WEEKS), F.lit(0.0), lambda total, x: total + x) / START_WEEKS
    zero = F.lit(0.0)
    state = F.struct(start.alias("level"), zero.alias("earlier"), zero.alias("tested"), F.lit(START_WEEKS).alias("week"))

    def step(seen: Column, x: Column) -> Column:
        error, is_test = F.abs(x - seen["level"]), seen["week"] >= WEEKS - TEST_WEEKS
        return F.struct(
            (seen["level"] + weight * (x - seen["level"])).alias("level"),
            (seen["earlier"] + F.when(is_test, 0.0).otherwise(error)).alias("earlier"),
            (seen["tested"] + F.when(is_test, error).otherwise(0.0)).alias("tested"),
            (seen["week"] + 1).alias("week"),
        )

    return F.aggregate(F.slice(series, START_WEEKS + 1, WEEKS - START_WEEKS), state, step)


def submission_forecast(subs: DataFrame, users: DataFrame, today: datetime.date, quota: int = 7) -> DataFrame:
    """Per city: what its creators lack to their monthly quotas, and whether the pace of the last weeks will bring it.

    The forecast is an exponentially smoothed weekly count. Its weight is, for each city, the one with the smallest errors
    in the weeks before the test weeks; ``forecast_error`` is then measured in the test weeks, and ``last_week_error`` is
    what repeating the week before would have given. Weeks have seven days, the last one ends today.
    """
    month, next_month = month_bounds(today.year, today.month)
    first = min(month, today - datetime.timedelta(days=7 * WEEKS - 1))
    rows = subs.where(F.col("tgl_input").between(F.lit(first), F.lit(today)))
    week = F.lit(WEEKS - 1) - F.floor(F.date_diff(F.lit(today), "tgl_input") / 7)
    # A busy creator is a few sums before anything is joined.
    per_user = rows.groupBy("user_input", week.cast("int").alias("week")).agg(
        F.count(F.lit(1)).alias("sent"), F.count(F.when(F.col("tgl_input") >= F.lit(month), 1)).alias("this_month")
    )
    creators = creator_cities(users)
    sent = creators.join(per_user, creators["userid"] == per_user["user_input"], "left")

    weekly = sent.where("week >= 0").groupBy("city", "week").agg(F.sum("sent").cast("double").alias("sent"))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "sent")))
    series = weekly.groupBy(F.col("city").alias("of")).agg(by_week.alias("counts"))

    months = sent.groupBy("userid", "city").agg(F.coalesce(F.sum("this_month"), F.lit(0)).alias("sent"))
    cities = months.groupBy("city").agg(
        F.count(F.lit(1)).alias("creators"),
        F.sum("sent").alias("submitted"),
        F.sum(F.greatest(F.lit(quota) - F.col("sent"), F.lit(0))).cast("bigint").alias("needed"),
    )
    counts = cities.join(series, cities["city"].eqNullSafe(series["of"]), "left").withColumn(
        "series", F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda i: F.coalesce(F.col("counts")[i], F.lit(0.0)))
    )
    fits = F.array(*(smoothed(F.col("series"), weight) for weight in WEIGHTS))
    best = F.array_min(F.transform(fits, lambda fit: F.struct(fit["earlier"], fit["tested"], fit["level"])))
    last = F.slice("series", WEEKS - TEST_WEEKS, TEST_WEEKS + 1)
    moves = F.zip_with(F.slice(last, 2, TEST_WEEKS), F.slice(last, 1, TEST_WEEKS), lambda a, b: F.abs(a - b))
    days_left = (next_month - today).days - 1
    judged = counts.withColumn("best", best).withColumn("expected", F.col("best.level") * F.lit(days_left / 7))
    return judged.select(
        "city",
        "creators",
        "submitted",
        "needed",
        "expected",
        F.greatest(F.col("needed") - F.col("expected"), F.lit(0.0)).alias("shortfall"),
        (F.col("best.tested") / TEST_WEEKS).alias("forecast_error"),
        (F.aggregate(moves, F.lit(0.0), lambda total, x: total + x) / TEST_WEEKS).alias("last_week_error"),
    )
