"""Menu trees, menu listings and code lists.

The three menu levels are flat tables linked by parent ids; grants name a node of any level. Trees are
nested bottom-up: level 3 is grouped under its level-2 parent, that under its level-1 parent, each with a
join and a ``collect_list`` per parent. Lists are sorted by putting the sort key first in a struct and
dropping it afterwards. Menu and role tables are small fixed code tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sorted_items(key: Column, item: Column) -> Column:
    """Aggregate: the items of a group ordered by key."""
    return F.transform(F.sort_array(F.collect_list(F.struct(key.alias("k"), item.alias("v")))), lambda s: s["v"])


def _grants(grants: DataFrame) -> DataFrame:
    return grants.select("roleid", F.col("menu_id").alias("node_id"))


def granted_tree(
    roles: DataFrame, level1: DataFrame, level2: DataFrame, level3: DataFrame, grants: DataFrame
) -> DataFrame:
    """Per role, the navigation tree of the nodes it may open.

    A node shows once per matching grant, and only under granted ancestors. Level 1 is ordered by menu id,
    lower levels by their node id. An empty sub-menu is null; a role with nothing granted gets ``[]``.
    """
    g = _grants(grants)
    l3 = level3.join(g, level3["sub_sub_menu_id"] == g["node_id"]).select(
        "roleid",
        "sub_menu_id",
        F.struct(
            F.col("sub_sub_menu_id").alias("k"),
            F.struct(
                F.col("icon").alias("icon"),
                F.col("redirect_to").alias("pageName"),
                F.col("sub_sub_menu_name").alias("title"),
            ).alias("v"),
        ).alias("node"),
    )
    l3_lists = l3.groupBy("roleid", "sub_menu_id").agg(
        F.transform(F.sort_array(F.collect_list("node")), lambda s: s["v"]).alias("children")
    )
    l2 = level2.join(g, level2["sub_menu_id"] == g["node_id"]).select("roleid", "menu_id", "sub_menu_id", "sub_menu_name", "icon", "redirect_to")
    l2 = l2.join(l3_lists, ["roleid", "sub_menu_id"], "left")
    l2_lists = l2.groupBy("roleid", "menu_id").agg(
        _sorted_items(
            F.col("sub_menu_id"),
            F.struct(
                F.col("icon").alias("icon"),
                F.col("redirect_to").alias("pageName"),
                F.col("sub_menu_name").alias("title"),
                F.when(F.size("children") > 0, F.col("children")).alias("subMenu"),
            ),
        ).alias("children")
    )
    l1 = level1.join(g, level1["menu_id"] == g["node_id"]).select("roleid", "menu_id", "menu_name", "icon", "redirect_to")
    l1 = l1.join(l2_lists, ["roleid", "menu_id"], "left")
    l1_lists = l1.groupBy("roleid").agg(
        _sorted_items(
            F.col("menu_id"),
            F.struct(
                F.col("icon").alias("icon"),
                F.col("redirect_to").alias("pageName"),
                F.col("menu_name").alias("title"),
                F.when(F.size("children") > 0, F.col("children")).alias("subMenu"),
            ),
        ).alias("menus")
    )
    out = roles.select("roleid").distinct().join(l1_lists, "roleid", "left")
    empty = F.array().cast(l1_lists.schema["menus"].dataType)
    return out.select("roleid", F.coalesce(F.col("menus"), empty).alias("menus"))


def _checked_nodes(nodes: DataFrame, node_col: str, roleids: list[str], grants: DataFrame) -> DataFrame:
    """Every (role, node) with ``checked``; a node granted n times appears n times, an ungranted one once."""
    per_role = nodes.withColumn("roleid", F.explode(F.array(*[F.lit(r) for r in roleids])))
    counts = _grants(grants).groupBy("roleid", "node_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_role.join(counts, (per_role["roleid"] == counts["roleid"]) & (per_role[node_col] == counts["node_id"]), "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    repeated = joined.select(
        per_role["*"],
        (n > 0).alias("checked"),
        F.explode(F.array_repeat(F.lit(1), F.greatest(n, F.lit(1)).cast("int"))).alias("_copy"),
    )
    return repeated.drop("_copy")


def permission_tree(
    roles: DataFrame, level1: DataFrame, level2: DataFrame, level3: DataFrame, grants: DataFrame
) -> DataFrame:
    """Per role, every menu node with whether the role holds a grant for it, nested by level.

    ``checked`` does not depend on ancestors. Each level is ordered by node id; a node without children has
    ``[]``; leaves have no children field. Level-2 nodes whose parent does not exist appear nowhere.
    """
    roleids = sorted({r["roleid"] for r in roles.select("roleid").distinct().collect()})
    l3 = _checked_nodes(level3, "sub_sub_menu_id", roleids, grants)
    l3_lists = l3.groupBy("roleid", "sub_menu_id").agg(
        _sorted_items(
            F.col("sub_sub_menu_id"),
            F.struct(
                F.col("sub_sub_menu_id").alias("id"),
                F.col("sub_sub_menu_name").alias("name"),
                F.col("checked").alias("checked"),
            ),
        ).alias("children")
    )
    leaf_type = l3_lists.schema["children"].dataType
    l2 = _checked_nodes(level2, "sub_menu_id", roleids, grants).join(l3_lists, ["roleid", "sub_menu_id"], "left")
    l2_lists = l2.groupBy("roleid", "menu_id").agg(
        _sorted_items(
            F.col("sub_menu_id"),
            F.struct(
                F.col("sub_menu_id").alias("id"),
                F.col("sub_menu_name").alias("name"),
                F.col("checked").alias("checked"),
                F.coalesce(F.col("children"), F.array().cast(leaf_type)).alias("children"),
            ),
        ).alias("children")
    )
    mid_type = l2_lists.schema["children"].dataType
    l1 = _checked_nodes(level1, "menu_id", roleids, grants).join(l2_lists, ["roleid", "menu_id"], "left")
    trees = l1.groupBy("roleid").agg(
        _sorted_items(
            F.col("menu_id"),
            F.struct(
                F.col("menu_id").alias("id"),
                F.col("menu_name").alias("name"),
                F.col("checked").alias("checked"),
                F.coalesce(F.col("children"), F.array().cast(mid_type)).alias("children"),
            ),
        ).alias("tree")
    )
    out = roles.select("roleid").distinct().join(trees, "roleid", "left")
    return out.select("roleid", F.coalesce(F.col("tree"), F.array().cast(trees.schema["tree"].dataType)).alias("tree"))


def top_level_requests(tree: DataFrame) -> DataFrame:
    """A flat grant request per role: the (id, checked) entries of the tree's top level, children ignored."""
    return tree.select(
        "roleid",
        F.transform("tree", lambda n: F.struct(n["id"].alias("id"), n["checked"].alias("checked"))).alias("menus"),
    )


def nodes_with_children(level2: DataFrame, level3: DataFrame) -> DataFrame:
    """Distinct level-2 (id, name) pairs that have at least one level-3 child, sorted."""
    parents = level3.select("sub_menu_id").distinct()
    return (
        level2.join(parents, "sub_menu_id", "left_semi")
        .select("sub_menu_id", "sub_menu_name")
        .distinct()
        .orderBy("sub_menu_id", "sub_menu_name")
    )


def menu_nodes(level1: DataFrame, level2: DataFrame, level3: DataFrame) -> DataFrame:
    """All nodes of the three levels with parent, display title, icon and target page."""
    parts = [
        level1.select(
            F.lit(1).alias("level"), "id", F.col("menu_id").alias("node_id"), F.lit(None).cast("string").alias("parent_id"),
            F.col("menu_name").alias("title"), "icon", F.col("redirect_to").alias("pageName"),
        ),
        level2.select(
            F.lit(2).alias("level"), "id", F.col("sub_menu_id").alias("node_id"), F.col("menu_id").alias("parent_id"),
            F.col("sub_menu_name").alias("title"), "icon", F.col("redirect_to").alias("pageName"),
        ),
        level3.select(
            F.lit(3).alias("level"), "id", F.col("sub_sub_menu_id").alias("node_id"), F.col("sub_menu_id").alias("parent_id"),
            F.col("sub_sub_menu_name").alias("title"), "icon", F.col("redirect_to").alias("pageName"),
        ),
    ]
    nodes = reduce(DataFrame.unionByName, parts)
    return nodes.orderBy("level", F.col("parent_id").asc_nulls_first(), "id")


def level1_choices(level1: DataFrame) -> DataFrame:
    """Level-1 menus as (menu_id, menu_name) choices, by menu id."""
    return level1.select("menu_id", "menu_name").orderBy("menu_id")


def code_lists(entries: DataFrame) -> DataFrame:
    """The entries of the six code lists, with names as the pickers show them: upper-cased, without outer spaces.

    ``join_value`` is the code of the parent entry (village to district, district to city, city to province).
    """
    return entries.select("list_name", "param_value", F.upper(F.trim("nama_value")).alias("nama_value"), "join_value").orderBy(
        "list_name", "nama_value", "param_value"
    )
