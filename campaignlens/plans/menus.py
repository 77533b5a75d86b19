"""Menu, entitlement and code-list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import changes, hierarchy
from ..sources.tables import Tables
from .changes import persist


def _levels(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return t["role_menu"], t["sub_role_menu"], t["sub_sub_role_menu"]


def granted_menu_tree(spark: SparkSession, location: str) -> DataFrame:
    """For every role, the navigation tree of menu nodes it may open."""
    t = Tables(spark, location)
    return hierarchy.granted_tree(t["cfg_role"], *_levels(t), t["user_role_menu"])


def permission_tree(spark: SparkSession, location: str) -> DataFrame:
    """For every role, the full menu tree with a checked flag per node."""
    t = Tables(spark, location)
    return hierarchy.permission_tree(t["cfg_role"], *_levels(t), t["user_role_menu"])


def replace_grants(spark: SparkSession, location: str, requests: DataFrame) -> DataFrame:
    """Replaces each requesting role's grants with the checked entries of its flat list; writes one new state."""
    grants = Tables(spark, location)["user_role_menu"]
    change = changes.replace_grants(grants, requests)
    return persist(spark, location, "replace_grants", "user_role_menu", change)


def nodes_with_children(spark: SparkSession, location: str) -> DataFrame:
    """Level-2 menus that have at least one level-3 child."""
    t = Tables(spark, location)
    return hierarchy.nodes_with_children(t["sub_role_menu"], t["sub_sub_role_menu"])


def list_menu_nodes(spark: SparkSession, location: str) -> DataFrame:
    """The three menu levels with display names and target pages."""
    return hierarchy.menu_nodes(*_levels(Tables(spark, location)))


def level1_choices(spark: SparkSession, location: str) -> DataFrame:
    """Level-1 menus as choices for a parent picker."""
    return hierarchy.level1_choices(Tables(spark, location)["role_menu"])


def code_lists(spark: SparkSession, location: str) -> DataFrame:
    """The six code lists with upper-cased display names, as one result."""
    return hierarchy.code_lists(Tables(spark, location)["parameter"])
