"""Connected components of a large graph, by alternating star contractions.

Each round hangs every node's neighbours on the smallest node it sees, first its larger ones, then its smaller ones.
Links only ever point nearer to the component's smallest node, so a chain of n links settles in about log n rounds.
No component is gathered anywhere: a round is two aggregations and two joins over links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import settle


def _mark(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, to see whether a round changed it."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest)).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is the smallest node of the component.

    ``links`` holds node pairs in columns ``a`` and ``b``. Repeated links, links in both directions and links of a
    node to itself are allowed; links with a null end are left out.
    """
    a, b = F.col("a"), F.col("b")
    links = settle(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    mark = _mark(links)
    while True:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where(b > a).join(smallest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        links = settle(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            return links.select(a.alias("node"), b.alias("root"))
