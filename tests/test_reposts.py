"""Titles that nearly repeat earlier ones, against a comparison of all titles with each other."""

from __future__ import annotations

import random
import re
from campaignlens.plans import quality
from campaignlens.sources.tables import read_table


def plain_reposts(rows: list[tuple[int, str | None, str | None]]) -> list[tuple]:
    seen, out = [], []
    for number, account, title in sorted(rows, key=lambda row: row[0]):
        words = frozenset(re.split(r"[ \t\r\n]+", (title or "").lower())) - {""}
        for original, first_account, other in seen:
            both = len(words & other)
            if words and 10 * both >= 8 * len(words | other):
                same = account is not None and first_account is not None and account.lower() == first_account.lower()
                out.append((number, original, both / len(words | other), same))
                break
        if words:
            seen.append((number, account, words))
    return out


def test_stored_posts(spark, sf001, odd):
    for location in (sf001, odd):
        rows = [tuple(row) for row in read_table(spark, "monitoring_link", location).select("id", "username", "title").collect()]
        assert sorted(map(tuple, quality.title_reposts(spark, location).collect())) == plain_reposts(rows)
