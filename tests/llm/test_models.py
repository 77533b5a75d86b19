"""Toxicity and quality scores: accuracy on held-out documents, the grammar's readings, and odd training rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from campaignlens.llm import queries, quality_model, toxicity


def area_under_curve(rows) -> float:
    good, bad = ([row["score"] for row in rows if row["label"] == label] for label in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in good for b in bad)
    return wins / (len(good) * len(bad))


@pytest.mark.parametrize(
    "label, job, least", [("toxic", queries.toxicity_scores, 0.94), ("quality", queries.quality_scores, 0.98)]
)
def test_held_out_documents(spark, sf1, label, job, least):
    labels = spark.read.parquet(f"{sf1}/labels.parquet").selectExpr("doc_id", f"{label} AS label").where("label IS NOT NULL")
    scored = job(spark, sf1)
    assert scored.count() == spark.read.parquet(f"{sf1}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert area_under_curve(rows) > least
    assert sum(row["predicted"] and not row["label"] for row in rows) <= 0.01 * len(rows)


def test_grammar_weighs_what_is_said_of_whom():
    """The insults are made up for the test."""
    model = toxicity.ToxicityModel(dict.fromkeys(toxicity.INSULTS, toxicity.SEED_WEIGHT))
    aimed, plain, denied, quoted = map(
        model.score_of, ("you are an idiot", "an idiot", "you are not an idiot", "she said you idiot")
    )
    assert aimed > plain > denied and plain > quoted
    assert model.score_of("I will kill time") == model.score_of("a quiet day") == model.score_of(None) == model.score_of("")
    assert model.score_of("I will kill. You rest.") == model.score_of("")


def test_everyday_words_need_a_person():
    """Without slurs learned from labels, only insults said of a person and threats to one count. They are made up."""
    score = toxicity.ToxicityModel({}).score_of
    for harmless in ("the clown in the circus took out the trash", "he took the trash out", "you kill time", "trash " * 50):
        assert score(harmless) < 0.5
    for toxic in ("you are such a clown", "clown, you!", "I will kill all of you", "ich werde dich umbringen"):
        assert score(toxic) > 0.5


def test_every_further_insult_counts():
    """The insults are made up for the test."""
    score = toxicity.ToxicityModel({}).score_of
    scores = [score("you are an idiot. " * n) for n in (1, 2, 3, 6, 12, 24)]
    assert scores == sorted(set(scores))


def test_calibration_does_not_depend_on_the_order_of_equal_scores():
    scores, labels = np.array([0.5, 0.5, 0.5, 0.1, 0.9]), np.array([1.0, 0.0, 1.0, 0.0, 1.0])
    results = [quality_model.isotonic(scores[list(o)], labels[list(o)]) for o in itertools.permutations(range(5))]
    assert all(np.allclose(one, results[0]) for one in results)


def test_apostrophes_hide_no_insult_or_threat():
    """The insults and threats are made up for the test."""
    score = toxicity.ToxicityModel(dict.fromkeys(toxicity.INSULTS, toxicity.SEED_WEIGHT)).score_of
    assert score("an 'idiot'") == score("l'imbécile") == score("l\u2019imbécile") == score("_idiot_") == score("an idiot") > score("")
    assert score("you're an idiot") == score("you are an idiot")
    assert score("je vais t'égorger") == score("je vais l'égorger") == score("I will 'kill' you") == score("I will kill you")
    assert score("this isn't an idiot") == score("this isn\u2019t an idiot") == score("this is not an idiot") < score("an idiot")
    assert score("pas l'ombre d'un imbécile") == score("pas ombre un imbécile")


@pytest.mark.parametrize("toxic, clean", [("gemeinheitsvoll", "gemeinheitslos"), ("zug", "zugabe"), ("ab" * 20, "ab" * 20 + "c")])
def test_words_that_differ_late_or_only_in_their_end_are_learned(spark, toxic, clean):
    """The labels are made up for the test; the words mean no one."""
    others = ["".join(letters) for letters in itertools.product("klmn", repeat=3)]
    rows = [(f"{other} {word} {other}", label) for other in others for word, label in ((toxic, 1), (clean, 0))]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score_of(f"heute {toxic} morgen") > 0.5 > model.score_of(f"heute {clean} morgen")


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality_model, "quality")])
@pytest.mark.parametrize("rows", [[], [("a b", None)], [("a b", 1), (None, 1)], [("a b", 1), (None, 0), ("", 1), ("c", 0)]])
def test_models_from_few_labels_score_every_text(spark, module, label, rows):
    model = module.fit(spark.createDataFrame(rows, f"text string, {label} int"))
    texts = spark.createDataFrame([(None,), ("",), ("word " * 50_000,), ("\0\U0001f600",)], "text string")
    assert all(0 <= row[0] <= 1 for row in texts.select(model.score(texts["text"])).collect())
