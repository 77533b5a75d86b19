"""Connected components of submissions that point to the same post.

Submissions are linked through shared keys (the link key and the video id). Components are found by min-label
propagation on the bipartite graph of submissions and keys: every key takes the lowest label of its
submissions, every submission the lowest label of its keys, until nothing changes. Both steps are
aggregations, whose partial step absorbs a key held by a huge share of the rows, and every join is against a
table with one row per id or per key. Each round also jumps every label to its own label, so long chains of
shared keys settle in a logarithmic number of rounds. Each round's labels are checkpointed to the shared checkpoint folder,
so the plan stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import link_key, video_id
from ..session import ensure_checkpoint_dir


def submission_keys(subs: DataFrame) -> DataFrame:
    """Edges (id, key) for each submission's link key and video id, where another submission has the same key."""
    by_link = subs.select("id", F.concat(F.lit("L:"), link_key("link")).alias("key"))
    by_video = subs.select("id", F.concat(F.lit("V:"), video_id("link")).alias("key"))
    edges = by_link.unionByName(by_video).where(F.col("key").isNotNull()).distinct()
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return edges.join(shared, "key", "left_semi").select("id", "key")


def components(edges: DataFrame) -> DataFrame:
    """(id, label) where label is the lowest id of the id's connected component over shared keys."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.groupBy("id").agg(F.min("id").alias("label"))
    labels = labels.checkpoint()
    while True:
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = edges.join(key_label, "key").groupBy("id").agg(F.min("key_label").alias("proposed"))
        stepped = labels.join(proposed, "id", "left").select(
            "id",
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("new_label"),
            F.col("label").alias("old_label"),
        )
        # Pointer jumping: a label is itself an id of the same component, so take its label too. Long chains
        # then settle in a logarithmic number of rounds. The join is on unique ids, so it never skews.
        parents = stepped.select(F.col("id").alias("new_label"), F.col("new_label").alias("parent_label"))
        nxt = stepped.join(parents, "new_label", "left").select(
            "id",
            F.least(F.col("new_label"), F.coalesce(F.col("parent_label"), F.col("new_label"))).alias("new_label"),
            "old_label",
        )
        nxt = nxt.checkpoint()
        settled = nxt.where(F.col("new_label") != F.col("old_label")).isEmpty()
        labels = nxt.select("id", F.col("new_label").alias("label"))
        if settled:
            return labels


def duplicate_video_clusters(subs: DataFrame) -> DataFrame:
    """Submissions in a cluster of two or more, with the cluster's lowest id and size."""
    labels = components(submission_keys(subs))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))
    )
