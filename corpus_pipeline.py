"""From raw documents to training tokens: the corpus operators one after another.

Each stage takes (spark, documents, folder of tables) and returns what it keeps, with the columns of the documents; the
last returns tokens. ``run`` writes every stage's result to the shared folder before the next one reads it, so a lost
executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import mixing, quality_model, queries, simhash, toxicity
from campaignlens.llm.scratch import settle


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    model = toxicity.fit(queries.training_rows(spark, location, docs, "toxic"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with a share of good ones of at least 0.3 among their like."""
    model = quality_model.fit(queries.training_rows(spark, location, docs, "quality"))
    return docs.where(model.score(F.col("text")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; of its repeated rows one stays.

    Rows without an id stay.
    """
    groups = settle(simhash.near_duplicates(docs, shingle_words=3, max_bits=2), "near-duplicates")
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    single, several = kept.join(repeated, "doc_id", "left_anti"), kept.join(repeated, "doc_id", "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id"])).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, which may be never. Rows without an id stay once."""
    taken = mixing.copies(docs).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    plan = settle(taken.where("copies != 1").select(F.col("doc_id").alias("of"), "copies"), "copies")
    copies = F.coalesce(plan["copies"], F.lit(1))
    mixed = docs.join(plan, docs["doc_id"] == plan["of"], "left").where(copies > 0)
    number = "_".join(["copy", *docs.columns])  # a name that no column has
    repeated = F.explode(F.array_repeat(F.lit(0), copies)).alias(number)
    return mixed.select(*(docs[c] for c in docs.columns), repeated).drop(number)


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document, packed, with their number and digests."""
    return queries.packed_tokens(docs, queries.rank_file(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents in ``location``."""
    docs = queries.table(spark, location, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, location), f"pipeline-{name}")
    return docs
