"""Account names with typing errors, against a comparison of all names."""

from __future__ import annotations

import random

from campaignlens.operators import lookalikes


def distance_at_most_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :] if len(b) - len(a) < 2 else False


def test_names_one_edit_apart(spark):
    draw = random.Random(9)
    names = sorted({"".join(draw.choices("ab_é", k=draw.randint(0, 6))) for _ in range(400)})
    table = spark.createDataFrame([(name,) for name in names], "name string")
    found = lookalikes.one_edit_apart(table.withColumnRenamed("name", "term"), table).collect()
    assert sorted(map(tuple, found)) == [(a, b) for a in names for b in names if distance_at_most_one(a, b)]


def test_search_forgives_a_typing_error(spark):
    posts = spark.createDataFrame([(1, "Dewi_Lestari"), (2, "dewi_lestary"), (3, "dewi"), (4, None), (5, "")], "id long, username string")
    terms = spark.createDataFrame([("DEWI_LESTARI",), ("dewo",), ("nobody",), (None,), ("dewi_lestari",)], "term string")
    found = lookalikes.search_accounts(posts, terms).collect()
    assert sorted(map(tuple, found)) == [("dewi_lestari", 1), ("dewi_lestari", 2), ("dewo", 3)]
