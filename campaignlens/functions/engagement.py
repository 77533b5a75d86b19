"""Engagement rate, level and counter formatting for measured posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import round_1_text, round_2

# Level names by unrounded rate, highest first: (lower bound, exclusive), label.
LEVELS: tuple[tuple[float, str], ...] = (
    (10.0, "VIRAL - Sangat Tinggi"),
    (5.0, "BAGUS - Di Atas Rata-rata"),
    (2.0, "NORMAL - Rata-rata"),
)
LOWEST_LEVEL = "RENDAH - Di Bawah Rata-rata"


def raw_rate(views: Column, likes: Column, comments: Column) -> Column:
    """``((likes + comments) / views) * 100`` in double arithmetic; null without views or likes.

    Shares and saves do not count; a null comment count counts as 0.
    """
    scored = views.isNotNull() & (views != 0) & likes.isNotNull()
    ratio = (likes + F.coalesce(comments, F.lit(0))).cast("double") / views.cast("double")
    return F.when(scored, ratio * F.lit(100.0))


def stored_raw_rate(view: str, liked: str, comment: str) -> Column:
    """The unrounded rate from counters stored as text. Any counter that is no integer fails the job, used or not."""
    texts = [F.col(c) for c in (view, liked, comment)]
    numbers = [c.try_cast("bigint") for c in texts]
    bad = F.lit(False)
    for text, number in zip(texts, numbers):
        bad = bad | (text.isNotNull() & number.isNull())
    shown = F.concat_ws(", ", *(F.coalesce(c, F.lit("null")) for c in texts))
    fail = F.raise_error(F.concat(F.lit("counters are not all integers: "), shown)).cast("double")
    return F.when(bad, fail).otherwise(raw_rate(*numbers))


def rate(views: Column, likes: Column, comments: Column) -> Column:
    """Engagement rate correctly rounded to two places."""
    return round_2(raw_rate(views, likes, comments))


def level_of(raw: Column) -> Column:
    """Level label from the unrounded rate; null when the rate is null."""
    expr = F.when(raw.isNull(), F.lit(None).cast("string"))
    for bound, label in LEVELS:
        expr = expr.when(raw > bound, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_LEVEL))


def format_count(n: Column) -> Column:
    """``N/A`` for null, ``x.xM`` from a million, ``x.xK`` from a thousand, else the integer with commas."""
    return (
        F.when(n.isNull(), F.lit("N/A"))
        .when(n >= 1_000_000, F.concat(round_1_text(n.cast("double") / 1_000_000.0), F.lit("M")))
        .when(n >= 1_000, F.concat(round_1_text(n.cast("double") / 1_000.0), F.lit("K")))
        .otherwise(F.format_number(n, 0))
    )
