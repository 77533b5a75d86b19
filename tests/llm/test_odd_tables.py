"""Every operator on tables with clashing extra columns, repeated rows and no rows; the pipeline on odd documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campaignlens.llm import bpe, mixing, queries, quality_rules, shards, simhash

TEXTS = [None, "", "a b c", "a b c", "one two three four " * 30, " ".join(map(str, range(70)))]
CLASHING = "id size hash of copies target rate shard slot unit part n root low print ids decoded words quality rule kept h i"


def rank_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), "rb") as file:
        return file.read()


OPERATORS = {
    "near_duplicates": simhash.near_duplicates,
    "shards": shards.assign_shards,
    "copies": mixing.copies,
    "rules": lambda docs: quality_rules.judge(docs, docs.selectExpr("doc_id", "1 AS quality")),
    "tokens": lambda docs: queries.packed_tokens(docs, rank_file()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_and_repeated_rows(spark, name):
    operator = OPERATORS[name]
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(TEXTS)], "doc_id long, text string, source string")
    plain = sorted(map(str, operator(docs).collect()))
    assert len(plain) == len(TEXTS)
    crowded = docs.select("*", *(F.lit("x").alias(c) for c in CLASHING.split()))
    assert sorted(map(str, operator(crowded).collect())) == plain
    assert operator(docs.where("doc_id < 0")).count() == 0
    if name != "rules":  # whose labels are repeated here too
        assert operator(docs.unionByName(docs)).count() == 2 * len(TEXTS)


def test_pipeline_on_odd_documents(spark, odd):
    docs = queries.table(spark, odd, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settle(stage(spark, docs, odd), name)
        assert docs.columns == queries.table(spark, odd, "documents").columns
        if name == "near_duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count()
    assert 0 < docs.count() <= 3 * before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == docs.count()


def test_pipeline_ends_in_token_ids(spark, odd):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    tokens = corpus_pipeline.settle(corpus_pipeline.STAGES[-1][1](spark, docs, odd), "tokens")
    decoded = {row["doc_id"]: row["decoded"].decode() for row in bpe.decode(tokens, rank_file()).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(TEXTS)}


def test_pipeline_keeps_one_of_repeated_rows(spark, odd):
    docs = spark.createDataFrame([(2, "a b c", "s"), (1, "a b c", "s"), (1, "a b c", "s"), (3, "x y z", "s")],
                                 "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, odd).collect()
    assert sorted(row["doc_id"] for row in kept) == [1, 3]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id < 0"), odd).count() == 0
