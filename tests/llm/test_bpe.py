"""Token ids against the tiktoken library, and texts decoded back."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from campaignlens.llm import bpe

RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("name", RANK_FILES)
def test_like_tiktoken(spark, name, odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        ranks = file.read()
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    draw = random.Random(4)
    pool = "aaab  \n\t\u00a0\u2003'stLléÉß中文の🙂\U0010ffff0123;;--<|endoftext|>"
    texts: list[str | None] = [None, "", " ", "  a", "a  ", "\n \n", "a\n b", "it's  I'll", "a" * 5_000, " " * 3_000 + "x"]
    texts += ["".join(draw.choices(pool, k=draw.randint(1, 80))) for _ in range(3_000)]
    texts += [row["text"] for row in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"] == text.encode()
