"""Text statistics against plain Python, and rules learned from planted labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from campaignlens.llm.quality_rules import FEATURES, judge, learn, text_statistics

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    counts, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated |= {i, i + 1, i + 2}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark):
    draw = random.Random(8)
    texts: list[str | None] = [None, "", "\n\n", "a", "a a a a", "a b c a b c", "x\nx\n\x0bx\n \nx", "é\U0001f600 #<>|\u00a0b\x1fc"]
    texts += ["".join(draw.choices("ab \n\t#A!\r", k=draw.randint(1, 120))) for _ in range(400)]
    rows = text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in rows.select("doc_id", *columns).collect():
        assert tuple(row)[1:] == plain_statistics(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_learned_rule_rejects_planted_rows(spark):
    """Texts are made up: every fifth one shouts and is labelled as bad."""
    draw = random.Random(1)
    docs, labels = [], []
    for i in range(1_500):
        words = [f"word{draw.randrange(5_000)}" for _ in range(80)]
        bad = i % 5 == 0
        docs.append((i, " ".join(word.upper() if bad else word for word in words)))
        if i < 1_000:
            labels.append((i, int(not bad)))
    docs += [(9_001, None), (9_002, ""), (9_003, "few words"), (9_004, "same words here " * 40)]
    judged = judge(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    ).collect()
    assert len(judged) == len(docs)
    for row in judged:
        assert row["base_failed"] == (row["doc_id"] > 9_000)
        assert row["kept"] == (row["doc_id"] < 9_000 and row["doc_id"] % 5 != 0)


def test_rare_kind_of_bad_rows_is_learned(spark):
    """Statistics are made up: one row in ten is bad, and only one in thirty of those has marks."""
    rows = [(i, int(i % 10 > 0), 0.1 if i % 300 == 0 else 0.0) for i in range(3_000)]
    known = spark.createDataFrame(rows, "doc_id long, quality int, mark_share double")
    rules = learn(known.withColumns({name: F.lit(0.0) for name in FEATURES if name != "mark_share"}))
    assert [condition.feature for rule in rules for condition in rule] == ["mark_share"]


def test_without_labels_only_the_fixed_limits_count(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([(2, None)], "doc_id long, quality int")
    assert {row["doc_id"]: row["kept"] for row in judge(docs, labels).collect()} == {1: False, 2: True}
    assert judge(docs.where("doc_id < 0"), labels).count() == 0
