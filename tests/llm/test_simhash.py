"""Near-duplicates against all pairs of fingerprints, compared one by one."""

from __future__ import annotations

import random
import re

import xxhash

from campaignlens.llm.components import component_roots
from campaignlens.llm.simhash import near_duplicates, near_links


def plain_fingerprint(text: str | None, n: int) -> int:
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= bits:
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: top(i) for i in prints}


def test_against_all_pairs(spark):
    """Texts are made up: long ones with few changed words, so that their fingerprints differ in few bits."""
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "two words", "Ünï CODE\u00a0x y\x1fz a", "a b c"]
    for _ in range(12):
        words = [f"w{draw.randrange(10_000)}" for _ in range(400)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(400)] = "changed"
    docs = spark.createDataFrame([(i * 7 % 101, text) for i, text in enumerate(texts)], "doc_id long, text string")
    prints = {i * 7 % 101: plain_fingerprint(text, 3) for i, text in enumerate(texts)}
    groups = plain_components(prints, 2)
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(set(groups.values())) < len(groups) - 10


def test_links_find_every_distance_up_to_the_threshold(spark):
    """Fingerprints that differ in given bits, the last one included, which the anchors leave out."""
    draw = random.Random(9)
    for bits in (1, 2, 3):
        prints: dict[int, int] = {}
        for _ in range(40):
            value = draw.getrandbits(64)
            for _ in range(4):
                prints[len(prints)] = value
                for place in draw.sample(range(64), draw.randint(1, bits + 1)):
                    value ^= 1 << place
            prints[len(prints)] = value ^ (1 << 63)
        signed = {i: p - (p >> 63 << 64) for i, p in prints.items()}
        table = spark.createDataFrame([(p,) for p in set(signed.values())], "print long")
        roots = {row["node"]: row["root"] for row in component_roots(near_links(table, bits)).collect()}
        found, wanted = {}, {}
        for i, group in plain_components(prints, bits).items():
            found.setdefault(roots.get(signed[i], signed[i]), set()).add(i)
            wanted.setdefault(group, set()).add(i)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(5, 5), (900, 901), (901, 900)], "a long, b long")
    found = {row["node"]: row["root"] for row in component_roots(links).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {901: 900}
