"""Quality scores of documents from the shape of their text.

Method: random Fourier features approximate a Gaussian kernel over document statistics. Every partition of the training
rows adds up its part of the normal equations, whose sum gives the ridge weights; isotonic calibration on rows kept out
of that fit turns the ridge score into the share of good documents at that score.

The statistics are shares of characters and words, so they do not grow with the text. A null or empty text is scored on
its all-zero statistics like any other. Language, source and ids are no inputs. With labels of one class only, or none,
every score is the share of good documents, or 0.5.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import bounded_sample

#: Labelled documents that a model is fitted on at most (about).
TRAINING_DOCS = 20_000
FEATURES, WIDTH, RIDGE, SEED = 256, 4.0, 1.0, 7
#: One labelled row in so many is kept for calibration.
CALIBRATE = 4

_BYTES = np.arange(256)
#: Which bytes count for each share of characters: symbols, capitals, small letters, digits, stops, line ends, non-ASCII.
BYTE_GROUPS = np.array(
    [
        np.isin(_BYTES, list(b"#*$%&|<>")),
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:")),
        np.isin(_BYTES, list(b"!?")),
        _BYTES == 10,
        _BYTES >= 128,
    ],
    dtype=float,
)
STATISTICS = len(BYTE_GROUPS) + 5


def statistics(text: str | None) -> np.ndarray:
    """Shares of byte groups, then word count, word length, repeated neighbours, distinct words and repeated lines."""
    data = (text or "").encode()
    if not (words := data.split()):
        return np.zeros(STATISTICS)
    shares = BYTE_GROUPS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    repeats = sum(map(operator.eq, words, words[1:])) / len(words)
    lines = [line for line in data.split(b"\n") if line]
    letters = sum(map(len, words)) / len(words)
    return np.array(
        [
            *np.sqrt(shares),
            math.log1p(len(words)) / 10,
            min(letters, 40) / 10,
            repeats,
            min(1.0, len(set(words)) / len(words) ** 0.8),
            1 - len(set(lines)) / len(lines),
        ]
    )


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # ridge scores, ascending
    shares: np.ndarray  # share of good documents at each

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return fourier((rows - self.mean) / self.scale) @ self.weights

    def score(self, text: Column) -> Column:
        """Score from 0 to 1 of a text column; higher means likelier good."""
        model = self

        @F.pandas_udf("double")
        def run(texts: pd.Series) -> pd.Series:
            rows = np.array([statistics(text) for text in texts]).reshape(-1, STATISTICS)
            return pd.Series(np.interp(model.raw(rows), model.steps, model.shares))

        return run(text.cast("string"))


def fourier(rows: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows; their inner products approximate a Gaussian kernel."""
    draw = np.random.default_rng(SEED)
    frequencies = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(rows @ frequencies + phases)
    return np.hstack([waves, np.ones((len(rows), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of good rows by score: neighbours that fall are pooled. One step stands at each pool's mean score.

    Equal scores are pooled first, so the order of the rows doesn't matter.
    """
    values, place, n = np.unique(scores, return_inverse=True, return_counts=True)
    pools: list[list[float]] = []  # good, rows, sum of scores
    for score, count, good in zip(values.tolist(), n.tolist(), np.bincount(place, labels).tolist()):
        pools.append([good, count, score * count])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, rows, total = pools.pop()
            pools[-1] = [pools[-1][0] + good, pools[-1][1] + rows, pools[-1][2] + total]
    good, rows, total = np.array(pools).T
    # Half a row of each class keeps the ends off 0 and 1, so scores beyond them can still be told apart by others.
    return total / rows, np.maximum.accumulate((good + 0.5) / (rows + 1))


def fit(labelled: DataFrame, most_docs: int = TRAINING_DOCS) -> QualityModel:
    """A model from labelled texts (columns ``text`` and ``quality``, 0 or 1).

    It is fitted on a sample of about ``most_docs`` rows at most, the same on every run. Rows with a null label are left
    out.
    """
    known = bounded_sample(labelled.where("quality in (0, 1)"), most_docs)
    sample = known.select(F.coalesce("text", F.lit("")).alias("text"), "quality").withColumn(
        "held", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(CALIBRATE)) == 0
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "x": [statistics(text).tolist() for text in batch["text"]],
                    "y": batch["quality"].astype("float64"),
                    "held": batch["held"],
                }
            )

    # A few statistics of each row of the bounded sample, read several times below.
    measured = sample.mapInPandas(measure, "x array<double>, y double, held boolean").cache()
    columns = [F.col("x")[i] for i in range(STATISTICS)]
    found = measured.agg(F.avg("y"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if found[0] is None or found[0] in (0.0, 1.0):
        measured.unpersist()
        level = 0.5 if found[0] is None else found[0]
        return QualityModel(
            np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.array([level])
        )
    mean, scale = np.array(found[1 : STATISTICS + 1]), np.array(found[STATISTICS + 1 :])
    scale[scale < 1e-6] = 1.0

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = fourier((np.stack(batch["x"]) - mean) / scale)
                total += z.T @ np.column_stack([z, batch["y"]])
        yield pd.DataFrame({"part": [total.tobytes()]})

    parts = measured.where("not held").select("x", "y").coalesce(8).mapInPandas(add_up, "part binary").collect()
    total = sum(np.frombuffer(part[0]) for part in parts).reshape(FEATURES + 1, FEATURES + 2)
    ridge = RIDGE * np.eye(FEATURES + 1)
    ridge[-1, -1] = 1e-6  # the constant is not held back
    weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
    model = QualityModel(mean, scale, weights, np.zeros(1), np.array([found[0]]))
    held = measured.where("held").select("x", "y").collect()
    measured.unpersist()
    if held:
        x, y = np.array([row["x"] for row in held]), np.array([row["y"] for row in held])
        model.steps, model.shares = isotonic(model.raw(x), y)
    return model
