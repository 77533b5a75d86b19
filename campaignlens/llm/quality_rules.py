"""Quality rules that can be read: text statistics, fixed limits and a learned decision list.

Method: sequential covering. A rule is a conjunction of thresholds on document statistics, grown one condition at a time
by information gain on one part of the labelled rows and pruned on the other. Rows that it covers are set aside and the
next rule is learned on the rest, until no rule is right often enough. The ordered rules become one Spark conditional
expression.

Every learning step is one aggregation of labelled rows into counts by statistic and threshold; the driver sees those
counts only. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import settle

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Statistics that rules may test, as shares that do not grow with the text.
FEATURES = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "same_neighbour_share": "n_same_neighbours / n_words",
    "dup_line_share": "n_dup_lines / n_words",
    "word_length": "word_chars / n_words",
}
#: A rule stays if it is right on at least this share of the rows kept for pruning, and covers this share of all.
LEAST_RIGHT, LEAST_COVER = 0.9, 0.002
#: Shares of the rows below a threshold: even steps, and tails that halve until they are smaller than the least cover.
TAILS = [1 / (24 * 2**i) for i in range(1, 6)]
POINTS = sorted({*(i / 24 for i in range(25)), *TAILS, *(1 - tail for tail in TAILS)})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""
    places = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, repeated_places)

    def repeated_places(placed: Column) -> Column:
        again = F.filter(
            placed, lambda x, k: (x["h"] == F.get(placed, k - 1)["h"]) | (x["h"] == F.get(placed, k + 1)["h"])
        )
        return _let(F.sort_array(F.transform(again, lambda x: x["i"])), reach)

    def reach(at: Column) -> Column:
        gaps = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return F.when(F.size(words) > 3, _let(windows, count)).otherwise(0)


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts for every row's whole text; all are 0 for a null text.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in three-word windows found twice or more), n_capitals, n_marks (``!`` and ``?``) and
    n_same_neighbours (words equal to the one before). Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))

    def of_words(words: Column) -> Column:
        same = F.filter(words, lambda word, i: word == F.get(words, i - 1))
        return F.struct(
            F.size(words).alias("n_words"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(same).alias("n_same_neighbours"),
        )

    def of_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(
        F.col(id_column).alias("id"),
        _let(F.array_remove(F.split(text, WORD_GAP), ""), of_words).alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        _let(lines, of_lines).alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[!?]")).alias("n_marks"),
    ).select("id", "words.*", "word_chars", "n_symbols", "n_dup_lines", "n_capitals", "n_marks")
    return counts.select(F.col("id").alias(id_column), *(F.col(c).cast("long") for c in counts.columns[1:]))


def with_features(statistics: DataFrame) -> DataFrame:
    """The statistics with every feature as a double, 0 where a text has no words."""
    shares = {name: F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})"), F.lit(0.0)) for name, e in FEATURES.items()}
    return statistics.withColumns(shares)


def learn(labelled: DataFrame, key: str = "doc_id") -> list[Rule]:
    """Rules for bad rows, in order, from features (``with_features``) and ``quality`` 0 or 1.

    Rows with a null label are left out. Without rows of both classes there are no rules.
    """
    known = labelled.where("quality in (0, 1)").select(
        *FEATURES,
        (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.xxhash64(key, F.lit("prune")), F.lit(3)) == 0).alias("prune"),
    )
    left = known = settle(known, "labelled-statistics")
    least = LEAST_COVER * known.count()
    rules: list[Rule] = []
    while rule := _next_rule(left, least):
        rules.append(rule)
        left = left.where(~_all(rule))
    return rules


def _next_rule(rows: DataFrame, least: float) -> Rule:
    """A rule that is right often enough and covers ``least`` bad rows, or none.

    Where the highest gain leads to no such rule, a second try starts from a condition that is right often enough by itself.
    """
    thresholds = _thresholds(rows)
    for sure in (False, True):
        if rule := _prune(rows, _grow(rows, thresholds, sure), least):
            return rule
    return ()


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """For every feature, values between which few rows lie, with the extremes and those of the rows where it is not 0.

    They come from both classes alike, so that a rare class has its own among them.
    """
    cuts: dict[str, set[float]] = {name: set() for name in FEATURES}
    whole = (F.percentile_approx(name, POINTS).alias(name) for name in FEATURES)
    not_0 = (F.percentile_approx(F.nullif(F.col(name), F.lit(0.0)), POINTS).alias(f"{name}_not_0") for name in FEATURES)
    for row in rows.groupBy("bad").agg(*whole, *not_0).collect():
        for name in FEATURES:
            cuts[name].update(row[name], row[f"{name}_not_0"] or ())
    # Midway between neighbouring values, so that a rule keeps its distance from the rows on both sides.
    return {name: [(low + high) / 2 for low, high in itertools.pairwise(sorted(values))] for name, values in cuts.items()}


def _bin(name: str, thresholds: Sequence[float]) -> Column:
    """The number of thresholds below a row's value."""
    cuts = F.array(*map(F.lit, thresholds)) if thresholds else F.array().cast("array<double>")
    return F.size(F.filter(cuts, lambda cut: cut < F.col(name)))


def _all(rule: Rule) -> Column:
    result = rule[0].column()
    for condition in rule[1:]:
        result &= condition.column()
    return result


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], sure: bool) -> Rule:
    """Add the condition with the highest gain until a rule covers no good rows or no gain outweighs the choice made.

    Among many conditions one gains something by chance, so a gain has to exceed the logarithm of their number.

    With ``sure`` the first condition is the one that covers most bad rows among those that are right often enough.
    """
    rule: Rule = ()
    bins = F.array(*(F.struct(F.lit(n).alias("name"), _bin(n, cuts).alias("bin")) for n, cuts in thresholds.items()))
    inside = rows.where(~F.col("prune")).select("*", F.explode(bins).alias("at"))
    chance = math.log(2 * max(1, sum(map(len, thresholds.values()))))
    while True:
        counts: dict[str, dict[int, tuple[int, int]]] = {}
        for row in inside.groupBy("at").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
            counts.setdefault(row["at"]["name"], {})[row["at"]["bin"]] = (row["bad"], row["good"])
        if not counts:
            return rule
        bad, good = (sum(pair[i] for pair in next(iter(counts.values())).values()) for i in (0, 1))
        if not bad or not good:
            return rule
        first_sure = sure and not rule
        best, best_gain = None, 0 if first_sure else chance
        for name, bins in counts.items():
            low_bad = low_good = 0
            for i, threshold in enumerate(thresholds[name]):
                low_bad += bins.get(i, (0, 0))[0]
                low_good += bins.get(i, (0, 0))[1]
                for above, p, n in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    if first_sure:
                        gain = p if p >= LEAST_RIGHT * (p + n) else 0
                    else:
                        gain = p * (math.log(p / (p + n)) - math.log(bad / (bad + good))) if p else 0
                    if gain > best_gain:
                        best, best_gain = Condition(name, above, threshold), gain
        if best is None:
            return rule
        rule += (best,)
        inside = inside.where(best.column())
    return rule


def _prune(rows: DataFrame, rule: Rule, least: float) -> Rule:
    """The start of the rule that does best on the rows kept for pruning, or none.

    It is none if every start is wrong too often or covers fewer than ``least`` bad rows.
    """
    if not rule:
        return ()
    starts = [rule[:size] for size in range(1, len(rule) + 1)]
    kept, bad = F.col("prune"), F.col("bad")
    counts = rows.agg(
        *(F.count_if(_all(start) & which) for start in starts for which in (bad, kept & bad, kept & ~bad))
    ).first()
    best, best_worth = (), 0.0
    for start, (covered, right, wrong) in zip(starts, itertools.batched(counts, 3)):
        if covered >= least and right and right / (right + wrong) >= LEAST_RIGHT:
            worth = (right - wrong) / (right + wrong) * math.log1p(right)
            if worth > best_worth:
                best, best_worth = start, worth
    return best


def verdict(rules: Sequence[Rule]) -> Column:
    """The first rule that covers a row, as text, or null: one conditional expression over the features."""
    result = F.lit(None).cast("string")
    for rule in reversed(rules):
        result = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(result)
    return result


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The statistics of every row, base_failed, the learned rule that rejects it (else null) and ``kept``.

    ``labels`` holds the id and ``quality`` (0 or 1) of some rows. A null or empty text has no words and fails the fixed
    limits. Repeated rows get equal results, other columns are ignored, and an empty table gives an empty result.
    """
    statistics = settle(text_statistics(docs, id_column, text_column), "text-statistics")
    features = with_features(statistics)
    rules = learn(features.where(~base_failed()).join(labels.select(id_column, "quality"), id_column), id_column)
    judged = features.withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
