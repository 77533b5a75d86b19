"""Url rules: parts of a url, the longest given rule, and rules mined from the urls that those decide."""

from __future__ import annotations

import re

from campaignlens.llm.url_filter import SiteRule, TokenRule, judge_urls, prune, sample_pages

RULES = (SiteRule("allow", "org"), SiteRule("block", "bad.org", "/es/"), SiteRule("allow", "bad.org", "/es/ok"))
SCHEMA = "page_id long, url string"


def test_parts_and_longest_rule(spark):
    urls = [
        None, "", "no scheme", "https://", "HTTP://WWW.Bad.ORG/es/ok?x=/", "http://bad.org/es/", "http://notbad.org/es/x",
        "http://bad.org?/es/", "http://bad.org#a/b", "http://ÄB.org/É\n/z?q#f", "x://y://z/w", "http://bad.org/ES/",
    ]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), RULES).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host = path = ""
        if "://" in (url := urls[row["page_id"]] or ""):
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        assert (row["host"], row["path"]) == (host, path)
        fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(str(r)), default=None)
        assert row["rule"] == (best and str(best))
        assert row["verdict"] == (best.verdict if best else "allow")


def test_mined_rules_judge_the_rest(spark):
    """Urls below /casino are blocked on known hosts, so they are blocked on unknown ones."""
    known = [f"https://{'bad' if i % 2 else 'good'}.org/{'casino' if i % 2 else 'news'}/{i}" for i in range(400)]
    urls = [*known, "https://new.net/casino/1", "https://new.net/news/1", "https://new.net/other/1"]
    rules = (SiteRule("allow", "good.org"), SiteRule("block", "bad.org"))
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), rules).collect()}
    assert [found[i]["verdict"] for i in (400, 401, 402)] == ["block", "allow", "allow"]
    assert found[400]["mined_tokens"] == "dir=casino" and found[402]["rule"] is None


def test_telling_parts_count_at_any_place(spark):
    known = [f"https://s{i % 7}.bad.org/a/b/c/casino/{i}?x=1&page={i}&win=2" for i in range(300)]
    known += [f"https://s{i % 7}.good.org/a/b/c/news/{i}?x=1&page={i}&q=2" for i in range(300)]
    urls = [*known, "https://new.net/z/y/x/w/casino/1", "https://new.net/1?b=1&win=1#f", "https://new.net/a/b/c/news/casinos", "https://new.net/#?win"]
    rules = (SiteRule("allow", "good.org"), SiteRule("block", "bad.org"))
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), rules).collect()}
    assert [found[i]["verdict"] for i in (600, 601, 602, 603)] == ["block", "block", "allow", "allow"]
    assert (found[600]["mined_tokens"], found[601]["mined_tokens"]) == ("dir=casino", "query=win")


def test_prune_drops_longer_rules_that_are_no_surer():
    short = TokenRule(frozenset("a"), "block", 0.9)
    surer = TokenRule(frozenset("ab"), "block", 0.95)
    other = TokenRule(frozenset("ac"), "allow", 0.9)
    assert set(prune([TokenRule(frozenset("ad"), "block", 0.9), surer, short, other])) == {short, surer, other}


def test_sample_takes_a_part_of_urls_with_equal_tokens(spark):
    labelled = spark.range(2_000).selectExpr("id", "array('dir=a') AS tokens", "'block' AS verdict")
    assert 400 < sample_pages(labelled, 0.25).count() < 600


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
