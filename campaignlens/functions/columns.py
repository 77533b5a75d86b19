"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scale and precision used to read engagement text as an exact decimal.
ENGAGEMENT_TYPE = "decimal(38,18)"
# Text that this type would round: more decimals than it holds, or a negative exponent.
TOO_FINE = r"\.[0-9]{18}[0-9]*[1-9]|[eE]-"
# Type of the count a decimal sum is divided by: its precision keeps 20 places in the quotient.
COUNT_DECIMAL = "decimal(12,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def link_key(c: str | Column) -> Column:
    """The link as compared for uniqueness: leading and trailing spaces removed, lower-cased."""
    return F.lower(F.trim(col(c)))


def nonempty(c: str | Column) -> Column:
    """Null for null or the empty string; a value of spaces is kept."""
    c = col(c)
    return F.when(c != F.lit(""), c)


def dash_if_missing(c: str | Column) -> Column:
    """``-`` for a null or empty value, as shown in duplicate reports."""
    return F.coalesce(nonempty(F.col(c) if isinstance(c, str) else c), F.lit("-"))


def video_id(c: str | Column) -> Column:
    """The digit run after the first ``/video/`` with a digit, else after the first ``v/`` with a digit.

    ``(?U)`` makes ``\\d`` match every Unicode decimal digit.
    """
    c = col(c)
    by_video = F.regexp_extract(c, r"(?U)/video/(\d+)", 1)
    by_v = F.regexp_extract(c, r"(?U)v/(\d+)", 1)
    return F.coalesce(nonempty(by_video), nonempty(by_v))


def strip_non_ascii(c: str | Column) -> Column:
    """Removes every character outside U+0000-U+007F (each half of a surrogate pair too)."""
    return F.regexp_replace(col(c), r"[^\x00-\x7F]", "")


def date_text(c: str | Column) -> Column:
    """A date as ``YYYY-MM-DD`` text; null stays null."""
    return F.date_format(col(c), "yyyy-MM-dd")


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit("0"))


def strict_long(c: str | Column, name: str | None = None) -> Column:
    """Reads integer text; null stays null and any other non-integer text fails the job."""
    c = col(c)
    label = name or "counter"
    parsed = c.try_cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"{label} is not an integer: "), c)).cast("bigint"),
        )
    )


def strict_decimal(c: str | Column, name: str = "engagement") -> Column:
    """Reads decimal text exactly; null stays null. Text that is no number, or too fine to be kept exactly, fails the job."""
    c = col(c)
    parsed = F.when(~c.rlike(TOO_FINE), c.try_cast(ENGAGEMENT_TYPE))
    return F.when(c.isNull(), F.lit(None).cast(ENGAGEMENT_TYPE)).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"{name} is not an exact decimal: "), c)).cast(ENGAGEMENT_TYPE),
        )
    )


#: Below this, 18 decimals are fewer digits than a double holds.
TINY_MEAN = 0.01


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` of an exact decimal sum, null when the count is 0."""
    return F.when(
        count > 0, total.cast(ENGAGEMENT_TYPE) / count.cast(COUNT_DECIMAL)
    )


def mean_as_double(total: Column, count: Column) -> Column:
    """Unrounded mean as a double, 0 when there is nothing to average.

    The exact quotient has 18 decimals, too few digits for a tiny mean, so such a one is divided as doubles.
    """
    exact = exact_mean(total, count)
    tiny = total.cast("double") / F.nullif(count, F.lit(0)).cast("double")
    return F.coalesce(F.when(F.abs(exact) < TINY_MEAN, tiny).otherwise(exact.cast("double")), F.lit(0.0))


def mean_half_up_2(total: Column, count: Column) -> Column:
    """Exact mean rounded half up to two places, as a double, 0 when there is nothing to average."""
    return F.coalesce(F.round(exact_mean(total, count), 2).cast("double"), F.lit(0.0))


def round_2(x: Column) -> Column:
    """A double correctly rounded to two places, exact ties to even.

    ``format_number`` rounds the double's exact binary value half-even, which is what correct rounding needs;
    ``round`` and ``bround`` round its shortest decimal text instead and differ on values such as 2.675.
    """
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")


def round_1_text(x: Column) -> Column:
    """A double as text with one correctly rounded decimal, exact ties to even."""
    return F.call_function("format_number", x, F.lit("0.0"))


def valid_integer_text(c: Column) -> Column:
    """Optional surrounding spaces, optional sign, ASCII digits, inside the signed 64-bit range."""
    return F.when(
        c.rlike(r"^\s*[+-]?[0-9]+\s*$"),
        F.coalesce(c.try_cast("decimal(38,0)").between(-(2**63), 2**63 - 1), F.lit(False)),
    ).otherwise(F.lit(False))


def valid_decimal_text(c: Column) -> Column:
    """Optional surrounding spaces and sign, digits with at most one decimal point and at least one digit."""
    return c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$")


def row_digest(df: DataFrame) -> Column:
    """A 256-bit digest of a whole row: different rows differ in it, by a microsecond or by a null too."""
    # JSON keeps milliseconds only, so times go in as text. Null fields are left out, which no value can imitate.
    timed = [f.name for f in df.schema.fields if f.dataType.typeName().startswith("timestamp")]
    values = [F.col(c).cast("string").alias(c) if c in timed else F.col(c) for c in df.columns]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def month_start(c: str | Column) -> Column:
    """First day of the date's calendar month; null stays null."""
    return F.trunc(col(c), "month").cast("date")


def month_of(as_of: datetime.date, year: int | None = None, month: int | None = None) -> tuple[int, int]:
    """The report month: each of year and month defaults separately to that of ``as_of``."""
    return (year if year is not None else as_of.year, month if month is not None else as_of.month)


def month_bounds(year: int, month: int) -> tuple[datetime.date, datetime.date]:
    """First day of the month and first day of the next month."""
    first = datetime.date(year, month, 1)
    nxt = datetime.date(year + month // 12, month % 12 + 1, 1)
    return first, nxt


def in_month(c: str | Column, year: int, month: int) -> Column:
    """Half-open date range for one calendar month with literal bounds, so the scan can skip row groups."""
    first, nxt = month_bounds(year, month)
    c = col(c)
    return (c >= F.lit(first)) & (c < F.lit(nxt))


def like_pattern(term: str) -> str:
    """``%term%`` for LIKE, lower-cased; ``%`` and ``_`` stay wildcards.

    A backslash before an ordinary character is dropped, since LIKE only accepts it before ``%``, ``_`` or
    another backslash.
    """
    out = []
    i = 0
    t = term.lower()
    while i < len(t):
        ch = t[i]
        if ch == "\\":
            nxt = t[i + 1] if i + 1 < len(t) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def zfill2(role: str | None) -> str | None:
    """Left-pads a role code to two characters with zeros, never shortening it."""
    if role is None:
        return None
    return role.zfill(2)
