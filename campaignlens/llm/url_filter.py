"""Allow or block pages by their url.

Given rules decide first: a rule names a host with all its subdomains and the start of a path, and the longest that fits
wins. Urls without such a rule are judged by association rules that FP-growth mines from labelled urls: combinations of
host parts, path parts and query names, at any place in a url, that go with one verdict. Rules below a least support or
confidence are dropped, and a rule is dropped where a shorter one is as sure. An inverted index from token to rules finds those whose tokens a url
holds; the surest, then the longest decides, and a url that none matches is allowed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Labelled urls that rules are mined from at most (about).
TRAINING_URLS = 200_000
#: A rule holds for at least this share of the labelled urls, and for at least so many of them.
LEAST_SUPPORT, LEAST_URLS = 0.002, 10
LEAST_CONFIDENCE = 0.8
#: Combinations are mined among a url's most telling tokens, at most so many. Rules match all tokens.
MOST_TOKENS = 12


@dataclass(frozen=True)
class SiteRule:
    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a url; both empty for null and for a url without ``://``.

    The host ends at the first ``/``, ``?`` or ``#`` and has A-Z lower-cased, the path ends at ``?`` or ``#``.
    """
    cut = F.instr(url, "://")
    rest = F.when(cut > 0, F.substring(url, cut + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls. For a short list of rules: it becomes one expression."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(str(r)), len(r.host))):  # the last one asked first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(str(rule))).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """All parts of a host with their place from the end, all path parts and query names, the ending and the scheme."""

    def named(name: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda value: value != ""), lambda value: F.concat(F.lit(name), value))

    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda label, i: F.concat(F.lit("host"), i, F.lit("="), label))
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    ending = F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1))
    scheme = F.array(F.regexp_extract(url, r"^([A-Za-z]+)://", 1))
    return F.array_distinct(
        F.concat(
            labels,
            named("dir=", F.split(path, "/")),
            named("query=", F.transform(query, lambda pair: F.substring_index(pair, "=", 1))),
            named("ending=", ending),
            named("scheme=", scheme),
        )
    )


@dataclass(frozen=True)
class TokenRule:
    tokens: frozenset[str]
    verdict: str
    confidence: float


def sample_pages(labelled: DataFrame, part: float) -> DataFrame:
    """About this part of the rows, always the same, drawn by page, so that urls with equal tokens are thinned alike."""
    return labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(part * 1_000_000))


def token_groups(sample: DataFrame, least: float) -> dict[str, tuple[str, float]]:
    """For each token of at least ``least`` urls: the name of its group, and how telling it is.

    Tokens that always occur together form a group, since mining them apart would only multiply the combinations. There are
    at most as many such tokens as urls have tokens, over the least support.
    """
    is_blocked = (F.col("verdict") == BLOCK).cast("int")
    mark = F.sum(F.pmod(F.xxhash64("id"), F.lit(1 << 40)))
    tokens = sample.select("id", F.explode("tokens").alias("token"), is_blocked.alias("blocked"))
    found = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("blocked"), mark.alias("mark"))
    base = sample.agg(F.avg(is_blocked)).first()[0]
    groups: dict[tuple, str] = {}
    return {
        row["token"]: (groups.setdefault((row["n"], row["mark"], row["blocked"]), row["token"]), abs(row["blocked"] / row["n"] - base))
        for row in sorted(found.where(F.col("n") >= least).collect(), key=lambda row: row["token"])
    }


def telling_groups(tokens: Column, groups: dict[str, tuple[str, float]]) -> Column:
    """The groups of a url's tokens, the most telling ones if there are many."""

    @F.pandas_udf("array<string>")
    def run(tokens: pd.Series) -> pd.Series:
        found = ({groups[token] for token in held if token in groups} for held in tokens)
        return pd.Series([[name for name, _ in sorted(held, key=lambda g: (-g[1], g[0]))[:MOST_TOKENS]] for held in found])

    return run(tokens)


def mine_rules(
    labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE, most_urls: int = TRAINING_URLS
) -> tuple[list[TokenRule], dict[str, str]]:
    """Association rules from combinations of token groups to verdicts, and the group of each token.

    ``labelled`` holds ``id``, ``tokens`` and ``verdict``. The rules are mined from about ``most_urls`` rows at most. With
    one verdict only, or no rows, there is nothing to tell apart and no rule.
    """
    shares = {row["verdict"]: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    if len(shares) < 2:
        return [], {}
    part = min(1.0, most_urls / sum(shares.values()))
    support = min(1.0, max(support, LEAST_URLS / (part * sum(shares.values()))))
    sample = sample_pages(labelled, part)
    groups = token_groups(sample, support * part * sum(shares.values()) * 0.9)
    telling = telling_groups(F.col("tokens"), groups)
    items = sample.select(F.array_append(telling, F.concat(F.lit("verdict="), "verdict")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rules = found.associationRules.where(F.col("consequent")[0].startswith("verdict=")).where(
        ~F.exists("antecedent", lambda token: token.startswith("verdict="))
    )
    mined = [
        TokenRule(frozenset(row["antecedent"]), row["consequent"][0].removeprefix("verdict="), row["confidence"])
        for row in rules.select("antecedent", "consequent", "confidence").collect()
    ]
    return prune(mined), {token: name for token, (name, _) in groups.items()}


def prune(rules: list[TokenRule]) -> list[TokenRule]:
    """Without the rules whose tokens hold those of a kept rule for the same verdict that is as sure."""
    kept: list[TokenRule] = []
    index: dict[str, list[int]] = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (len(r.tokens), -r.confidence, sorted(r.tokens))):
        held = Counter(i for token in rule.tokens for i in index[token])
        if any(
            n == len(kept[i].tokens) and kept[i].verdict == rule.verdict and kept[i].confidence >= rule.confidence
            for i, n in held.items()
        ):
            continue
        for token in rule.tokens:
            index[token].append(len(kept))
        kept.append(rule)
    return kept


def mined_verdict(tokens: Column, rules: list[TokenRule], groups: dict[str, str]) -> Column:
    """Struct (verdict, tokens) of the surest matching rule, then the longest; allow without tokens if none matches.

    Any token of a group stands for it.
    """
    index: dict[str, list[int]] = defaultdict(list)
    for i, rule in enumerate(rules):
        for token in rule.tokens:
            index[token].append(i)
    index = dict(index)

    def judge(held: tuple[str, ...]) -> tuple[str, str | None]:
        counts = Counter(i for group in {groups.get(token) for token in held} for i in index.get(group, ()))
        fitting = [rules[i] for i, n in counts.items() if n == len(rules[i].tokens)]
        if not fitting:
            return ALLOW, None
        best = max(fitting, key=lambda r: (r.confidence, len(r.tokens), r.verdict == BLOCK, sorted(r.tokens)))
        return best.verdict, " ".join(sorted(token for token in held if groups.get(token) in best.tokens))

    @F.pandas_udf("verdict string, tokens string")
    def run(tokens: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(tuple(held)) for held in tokens], columns=["verdict", "tokens"], dtype=object)

    return run(tokens)


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, mined_tokens) for every row.

    The urls that the given rules decide are the labels from which the other verdicts are learned. Repeated rows get equal
    results, other columns are ignored, and an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = site_rule(F.col("host"), F.col("path"), rules)
    known = parts.select(
        "id", "host", "path", rule.alias("rule"), verdict.alias("given"),
        url_tokens(F.col("host"), F.col("path"), F.coalesce("url", F.lit(""))).alias("tokens"),
    )
    rules, groups = mine_rules(known.where("given is not null").select("id", "tokens", F.col("given").alias("verdict")))
    judged = known.withColumn("mined", mined_verdict(F.col("tokens"), rules, groups))
    return judged.select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("given", "mined.verdict").alias("verdict"),
        F.when(F.col("given").isNull(), F.col("mined.tokens")).alias("mined_tokens"),
    )
