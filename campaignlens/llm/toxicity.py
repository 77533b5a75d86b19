"""Toxicity scores from a weighted finite-state grammar of insults and threats.

Method: the words of a clause are read as classes (slur, insult, threat, person, link, negation, report). Four transducers
are composed into one machine that rewrites this reading, each passing on what it wrote to the next:

* negation denies what it reaches and cancels threats;
* reported speech marks what follows a verb of speech as quoted;
* insult needs the sequence person, linking words, insult ("you are such a clown") or insult, person ("clown, you"), and
  writes it as aimed. By itself an everyday word such as "trash" is a mere mention;
* threat needs its person next to it, before ("dich umbringen") or after ("kill all of you"), and writes a menace;
* slurs, words that labelled documents have shown to be toxic by themselves, count without a person, too.

A matched clause scores the weight of its readings by kind. A document's clauses are summed by kind and enter its score by
their logarithm, so each further one counts, but ever less.

Insults are the seed words below; slurs are word stems learned from labelled documents: stems that toxic documents hold in
many contexts and other documents hardly ever. How much each kind counts is fitted to the same labels. Language, source
and ids are no inputs.

A null or empty text, or one without a match, gets the share of toxic documents among those without a match. Without
usable labels the seeds and the weights below decide alone.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import bounded_sample

#: Insults in English, Spanish, French and German.
INSULTS = set(
    "idiot moron stupid loser scum trash worthless pathetic disgusting clown "
    "idiota estúpido imbécil basura payaso inútil asqueroso "
    "imbécile stupide ordure minable crétin abruti "
    "dummkopf trottel abschaum versager widerlich wertlos".split()
)
#: Verbs of violence in the same languages.
THREATS = (
    "kill murder strangle stab shoot matar mataré asesinar apuñalar tuer tuerai égorger poignarder "
    "töten umbringen erstechen erschießen"
).split()
#: Words for the persons meant.
PERSONS = set(
    "you your yours he she they him her them tú ti usted ustedes te él ella ellos toi tu vous ton ta votre il lui eux "
    "du dich dir euch ihr er sie ihn t l".split()
)
#: Those that stand before the verb whose object they are.
OBJECTS = set("te t l os vous dich dir euch ihn".split())
NEGATIONS = set("not no never isn't aren't nunca jamás tampoco pas jamais aucun nicht nie kein keine niemals".split())
REPORTS = set(
    "said says called wrote quoted claims dijo dice llamó escribió dit disait appelait écrit sagte sagt nannte schrieb".split()
)

#: Words that may stand between a person and what they are called.
LINKS = set(
    "are is am was were be being re a an the such so really just total totally complete utter all of "
    "eres es está son un una tan muy es est êtes sont une si très vraiment bist ist seid sind ein eine so sehr echt".split()
)

WORD_CLASSES = {
    "negation": NEGATIONS,
    "object": OBJECTS,
    "person": PERSONS,
    "report": REPORTS,
    "threat": set(THREATS),
    "link": LINKS,
}

KINDS = ("slur", "aimed", "denied", "quoted", "menace", "mention")
#: Weight of each kind before labels are seen, after the start value of a text without any.
PRIOR = np.array([-3.0, 1.2, 1.4, 0.05, 0.05, 1.4, 0.1])
SEED_WEIGHT, MOST_WEIGHT = 4.0, 12.0
#: Letters of the shortest and the longest stem; words of any length are learned whole as well.
SHORTEST_STEM, LONGEST_STEM = 4, 24
#: Of the documents with a learned stem, the least share that is toxic.
LEAST_SHARE = 0.95
#: Labelled documents that a model is fitted on at most (about).
TRAINING_DOCS = 20_000
#: Ends a stem that is a whole word.
WORD_END = " "
CLAUSE_END = re.compile(r"[.!?;:\n]")
#: Elided articles and pronouns and shortened verbs, which are no words of their own (l'imbécile, you're). A pronoun for the
#: person meant stays: t' always, l' before a threat.
PARTICLE = re.compile(
    rf"\b(?:[cdjmns]|\w*qu|l(?!'(?:{'|'.join(THREATS)})\b))'(?=\w)|(?<=\w)'(?:s|re|ll|ve|d|m)\b"
)
#: Apostrophes part words, except in negations such as isn't.
WORD = re.compile(r"[^\W_]+n't\b|[^\W_]+")
LETTERS = re.compile(r"[^\W\d_]+")

CLASSES = ("slur", "insult", "threat", "object", "person", "link", "negation", "report", "other")


def negation(state: int, symbol: str) -> tuple[int, str]:
    """A negation reaches the three words after it."""
    if symbol == "negation":
        return 3, "link"
    left = max(0, state - 1)
    if state and symbol in ("slur", "insult"):
        return left, "denied"
    return left, "other" if state and symbol == "threat" else symbol


def report(state: int, symbol: str) -> tuple[int, str]:
    """After a verb of speech the rest of the clause is someone else's."""
    if symbol == "report":
        return 1, "other"
    if state and symbol in ("slur", "insult"):
        return state, "quoted"
    return state, "other" if state and symbol == "threat" else symbol


def insult(state: int, symbol: str) -> tuple[int, str]:
    """State 1: a person was named and only linking words followed; state 2: the last word was an insult without a person."""
    if symbol in ("object", "person"):
        return 1, "aimed person" if state == 2 else symbol
    if symbol in ("slur", "insult"):
        return (1, "aimed") if state == 1 else (2, "mention" if symbol == "insult" else symbol)
    return 1 if state == 1 and symbol == "link" else 0, symbol


def threat(state: int, symbol: str) -> tuple[int, str]:
    """State 1: the last word was an object that awaits its verb; state 2: a threat was made and only linking words followed."""
    if symbol in ("object", "person", "aimed person"):
        return (0, "menace") if state == 2 else (int(symbol == "object"), "aimed" if symbol == "aimed person" else "other")
    if symbol == "threat":
        return (0, "menace") if state == 1 else (2, "other")
    return 2 if state == 2 and symbol == "link" else 0, "other" if symbol == "link" else symbol


def compose(*transducers) -> dict[tuple, tuple]:
    """One transition table for transducers that each read what the one before writes."""
    table, known = {}, [(0,) * len(transducers)]
    for states in known:  # grows while new states are reached
        for read in CLASSES:
            reached, symbol = [], read
            for transducer, state in zip(transducers, states):
                state, symbol = transducer(state, symbol)
                reached.append(state)
            table[states, read] = tuple(reached), symbol
            if tuple(reached) not in known:
                known.append(tuple(reached))
    return table


GRAMMAR = compose(negation, report, insult, threat)
START = (0, 0, 0, 0)


@dataclass
class ToxicityModel:
    #: Stems of slurs with their weights.
    stems: dict[str, float]
    weights: list[float] = field(default_factory=lambda: PRIOR.tolist())

    def __post_init__(self):
        self.lengths = sorted({len(stem) for stem in itertools.chain(self.stems, INSULTS)})
        self.finder = None

    def __getstate__(self):
        return {"stems": self.stems, "weights": self.weights}

    def __setstate__(self, state):
        self.__init__(**state)

    def _class_of(self, word: str) -> tuple[str, float]:
        ended = word + WORD_END
        starts = [ended[:n] for n in self.lengths]
        if weight := max(self.stems.get(start, 0.0) for start in starts):
            return "slur", weight
        if not INSULTS.isdisjoint(starts):
            return "insult", SEED_WEIGHT
        for name, words in WORD_CLASSES.items():
            if word in words:
                return name, SEED_WEIGHT
        return "other", 0.0

    def clauses(self, text: str) -> Iterator[str]:
        """The clauses that hold an insult or a threat."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for word in itertools.chain(self.stems, INSULTS, THREATS):
                word = word.removesuffix(WORD_END)
                self.finder.add_word(word, len(word))
            self.finder.make_automaton()
        starts = [
            end - size + 1 for end, size in self.finder.iter(text) if end < size or not text[end - size].isalnum()
        ]
        if not starts:
            return
        borders = [-1, *(m.start() for m in CLAUSE_END.finditer(text)), len(text)]
        for clause in sorted({bisect.bisect_left(borders, start) for start in starts}):
            yield text[borders[clause - 1] + 1 : borders[clause]]

    def readings(self, text: str | None) -> np.ndarray:
        """Logarithm of the summed weight of the text's matched clauses by kind, after a constant 1."""
        found = dict.fromkeys(KINDS, 0.0)
        for clause in self.clauses((text or "").lower().replace("\u2019", "'")):
            state = START
            for word in WORD.findall(PARTICLE.sub("", clause)):
                read, weight = self._class_of(word)
                state, written = GRAMMAR[state, read]
                if written in found:
                    found[written] += weight or SEED_WEIGHT
        return np.array([1.0, *(SEED_WEIGHT * math.log1p(found[kind] / SEED_WEIGHT) for kind in KINDS)])

    def score_of(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-float(np.clip(self.readings(text) @ self.weights, -30, 30))))

    def score(self, text: Column) -> Column:
        """Score from 0 to 1 of a text column; higher means likelier toxic."""
        model = self

        @F.pandas_udf("double")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series([model.score_of(text) for text in texts], dtype="float64")

        return run(text.cast("string"))


def stems_of(word: str) -> set[str]:
    """The word with its end, and its starts from the shortest to the longest stem."""
    return {word + WORD_END, *(word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))}


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word stems that mark toxic texts, weighted by log odds.

    A stem's support is the number of different words that follow it, so that copies of one text count once.
    """
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}

    def in_context(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text in batch["text"]:
                words = LETTERS.findall(text.lower())
                seen.update(zip(words, [*words[1:], ""]))
            pairs = {(stem, after) for word, after in seen for stem in stems_of(word)}
            yield pd.DataFrame(list(pairs), columns=["stem", "after"], dtype=str)

    support = {
        row["stem"]: row["n"]
        for row in sample.where("toxic = 1")
        .select("text")
        .mapInPandas(in_context, "stem string, after string")
        .groupBy("stem")
        .agg(F.countDistinct("after").alias("n"))
        .where("n >= 5")
        .collect()
    }

    def count_clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen = set(LETTERS.findall(text.lower()))
                held.update({stem for word in seen for stem in stems_of(word)} & support.keys())
        yield pd.DataFrame({"stem": list(held.keys()), "n": list(held.values())}).astype({"stem": str, "n": "int64"})

    in_clean = {
        row["stem"]: row["n"]
        for row in sample.where("toxic = 0").select("text").mapInPandas(count_clean, "stem string, n long")
        .groupBy("stem").agg(F.sum("n").alias("n")).collect()
    }
    base = toxic / (toxic + clean)
    learned = {}
    for stem, n in support.items():
        n, other = min(n, toxic), in_clean.get(stem, 0)
        share = n / (n + other)
        evidence = n * math.log(share / base) + (other * math.log((1 - share) / (1 - base)) if other else 0)
        if share >= LEAST_SHARE and evidence > math.log(20 * len(support)):
            odds = math.log((n + 0.5) / (toxic + 1)) - math.log((other + 0.5) / (clean + 1))
            learned[stem] = min(MOST_WEIGHT, odds)
    # A stem yields to a longer one that is kept, stands for nearly all its toxic uses and fewer of the others.
    kept, yields = {}, set()
    for stem in sorted(learned, key=len, reverse=True):
        if stem not in yields:
            kept[stem] = learned[stem]
            yields.update(
                start
                for start in stems_of(stem.removesuffix(WORD_END)) - {stem}
                if support[stem] >= 0.8 * support.get(start, 0) and in_clean.get(stem, 0) < in_clean.get(start, 0)
            )
    return kept


def fit(labelled: DataFrame, most_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """A model from labelled texts (columns ``text`` and ``toxic``, 0 or 1).

    It is fitted on a sample of about ``most_docs`` rows at most. Rows with a null label or text are left out.
    """
    sample = bounded_sample(labelled.where("toxic in (0, 1) and text is not null"), most_docs).select("text", "toxic")
    model = ToxicityModel(learn_stems(sample))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [model.readings(text).tolist() for text in batch["text"]]
            yield pd.DataFrame({"x": rows, "y": batch["toxic"].astype("float64")})

    # Equal readings are counted, so the driver gets far fewer rows than the sample has.
    rows = sample.mapInPandas(read, "x array<double>, y double").groupBy("x", "y").count().collect()
    if rows:
        x, y, n = (np.array([row[i] for row in rows], dtype=float) for i in range(3))
        model.weights = fit_weights(x, y, n).tolist()
    return model


def fit_weights(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near PRIOR where the labels say little."""
    weights, pull = PRIOR.copy(), np.diag([0.1, *[4] * len(KINDS)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + pull @ (weights - PRIOR)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + pull, slope)
        weights -= np.clip(step, -2, 2)
        weights[1:] = np.maximum(weights[1:], PRIOR[1:] / 2)  # an insult never counts as a sign of a clean text
        if np.abs(step).max() < 1e-6:
            break
    return weights
