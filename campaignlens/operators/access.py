"""Row-level visibility of submissions and measured posts for one viewer.

Access is a filter, not security: the viewer is trusted as given. Listings and dashboards follow different
rules, so each caller names its policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import zfill2

ADMIN_ROLES = ("00", "01")
CREATOR_ROLE = "02"
COORDINATOR_ROLE = "03"


def same_city_rows(facts: DataFrame, users: DataFrame, viewer: str) -> DataFrame:
    """Rows whose submitter has a user row whose city equals one of the viewer's cities exactly.

    One lazy plan: the viewer's cities, the users of those cities, then a semi-join, so no city is collected.
    A viewer without a city sees nothing.
    """
    viewer_cities = (
        users.where((F.col("userid") == F.lit(viewer)) & F.col("kota").isNotNull())
        .select("kota")
        .distinct()
    )
    city_users = users.join(viewer_cities, "kota", "left_semi").select(
        F.col("userid").alias("_scope_userid")
    )
    return facts.join(city_users, facts["user_input"] == city_users["_scope_userid"], "left_semi")


def scope_listing(
    facts: DataFrame, users: DataFrame, viewer: str, role: str | None, strict: bool = False
) -> DataFrame:
    """Listing scope: admins see all, creators their own rows, coordinators their city.

    An unknown or missing role sees all rows, as the listings always did; with ``strict`` it sees none.
    """
    if role in ADMIN_ROLES:
        return facts
    if role == CREATOR_ROLE:
        return facts.where(F.col("user_input") == F.lit(viewer))
    if role == COORDINATOR_ROLE:
        return same_city_rows(facts, users, viewer)
    return facts.where(F.lit(False)) if strict else facts


def scope_dashboard_own(facts: DataFrame, viewer: str, role: str | None) -> DataFrame:
    """Theme dashboard scope: the padded role 00 or 01 sees all rows, anyone else only their own."""
    if zfill2(role) in ADMIN_ROLES:
        return facts
    return facts.where(F.col("user_input") == F.lit(viewer))


def viewer_city(users: DataFrame, viewer: str) -> str | None:
    """The viewer's city (the lowest one if the viewer has several user rows), looked up as one value."""
    row = (
        users.where((F.col("userid") == F.lit(viewer)) & F.col("kota").isNotNull())
        .agg(F.min("kota").alias("kota"))
        .first()
    )
    return None if row is None else row["kota"]
