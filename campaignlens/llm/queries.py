"""The corpus operators applied to the stored tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import bpe, mixing, quality_model, quality_rules, repeats, shards, simhash, top_k, toxicity, url_filter, warc, whitening
from .scratch import settle

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def held_out() -> Column:
    """Documents whose labels no model sees, so that its scores on them can be checked: one in five."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


#: Labels that one model learns from at most (about).
TRAINING_LABELS = 20_000


def training_rows(spark: SparkSession, location: str, docs: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label) of at most about ``TRAINING_LABELS`` documents that models may learn from, the same on every run.

    The labels are chosen before any text is read, so few enough are left to be sent to the documents.
    """
    labels = table(spark, location, "labels").where(~held_out()).where(F.col(label).isin(0, 1)).select("doc_id", label)
    share = min(1.0, TRAINING_LABELS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "training")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write every page into web archives, read the archives back and list their records."""
    path = new_run_dir(spark, "llm-archives")
    warc.write_warc(table(spark, location, "pages"), path)
    records = warc.read_warc(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "problem"
    )


#: What is known about sites: (verdict, host with its subdomains, start of the path).
SITE_RULES = (
    url_filter.SiteRule("allow", "org", "/"),
    url_filter.SiteRule("block", "example.org", "/es/"),
    url_filter.SiteRule("block", "example.org", "/en/1"),
    url_filter.SiteRule("allow", "com", "/fr/"),
    url_filter.SiteRule("block", "com", "/de/"),
)


def judged_pages(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block every page by its url: by site rules first, else by rules mined from the urls they decide."""
    return url_filter.judge_urls(table(spark, location, "pages"), SITE_RULES)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, location, "documents")
    model = toxicity.fit(training_rows(spark, location, docs, "toxic"))
    return predictions(docs, model.score(F.col("text")), 0.5)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = table(spark, location, "documents")
    model = quality_model.fit(training_rows(spark, location, docs, "quality"))
    return predictions(docs, model.score(F.col("text")), 0.3)


def predictions(docs: DataFrame, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes that keep equal texts together."""
    assigned = shards.assign_shards(table(spark, location, "documents"), 40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return assigned.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector with all others, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = top_k.usable(F.col("embedding"))
    vectors = table(spark, location, "embeddings").where(usable).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5)


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Every vector along the first 4 principal components of all distinct ones, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = top_k.usable(F.col("embedding"))
    vectors = table(spark, location, "embeddings").where(usable).select("vec_id", steps.alias("vector"))
    whitened = whitening.whiten(vectors, 4, id_column="vec_id")
    return whitened.withColumn("component", F.col("component").cast("int"))


def unrepeated_documents(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that also stand elsewhere."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeats.remove_repeats(table(spark, location, "documents"), 200).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from every document."""
    mixed = mixing.copies(table(spark, location, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies", "rate")


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which documents the text statistics keep: by fixed limits, then by rules learned from the labels."""
    labels = table(spark, location, "labels").select("doc_id", "quality")
    return quality_rules.judge(table(spark, location, "documents"), labels)


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, location, "documents"), shingle_words=3, max_bits=2)


def rank_file(spark: SparkSession, tokenizers: str | None = None) -> bytes:
    """The multilingual rank file of a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return bpe.read_rank_file(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))


def tokenized_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text decoded from them."""
    return packed_tokens(table(spark, location, "documents"), rank_file(spark)).drop("ids")


def packed_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Every document's packed token ids, their number, and digests of them and of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
