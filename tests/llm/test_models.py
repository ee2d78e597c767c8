"""Classifiers learn from small made-up texts and predict held-out ones."""

import random

import numpy as np
import pytest

from ticklens.llm import language, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, quality int, toxic int"
WORDS = {"aa": ["mala", "kano", "ruti", "bamo"], "bb": ["schtz", "krrn", "wüst", "pfling"]}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    out = []
    for k in range(400):
        lang = rng.choice(["aa", "bb"])
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        words = [rng.choice(WORDS[lang]) + rng.choice("aeiou") for _ in range(60)]
        if toxic:
            words[10:10] = [rng.choice(["idiot", "trash", "scum", "moron"])] * 2
        if not good:
            words = [w.upper() + "!!" for w in words]
        out.append((k, " ".join(words), lang, int(good), int(toxic)))
    return out


ODD = [(1000, None, None, None, None), (1001, "", "aa", 1, 0), (1002, "123 !?", "aa", 1, 0), (None, "mala", None, None, None)]


def test_held_out_texts_are_classified(spark, rows):
    docs = spark.createDataFrame(rows + ODD, SCHEMA).selectExpr("*", "'old' as lang_score", "'x' as score")
    seen, truth = docs.where("doc_id < 250 or doc_id >= 1000"), {r[0]: r for r in rows}
    unseen = [k for k in truth if k >= 250]

    found = {r.doc_id: r for r in language.identify(docs, language.fit_languages(seen)).collect()}
    assert len(found) == len(rows) + len(ODD)
    assert all(found[k].lang_pred == truth[k][2] and not found[k].lang_rejected for k in unseen)
    assert all(found[k].lang_pred == "und" and found[k].lang_rejected for k in (1000, 1001, 1002))

    found = {r.doc_id: r.score for r in quality.quality_scores(docs, quality.fit_quality(seen)).collect()}
    assert sum((found[k] >= 0.5) == truth[k][3] for k in unseen) >= 0.97 * len(unseen)
    assert all(0 <= score <= 1 for score in found.values())

    found = {r.doc_id: r.toxic for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(seen)).collect()}
    assert sum((found[k] >= 0.5) == truth[k][4] for k in unseen) >= 0.97 * len(unseen)
    assert found[1000] < 0.5 and found[1001] < 0.5


def test_texts_like_no_language_are_rejected(spark, rows):
    # All texts are made up for the test; a few sample rows are junk under a language's name.
    rng = random.Random(8)

    def junk(size, signs="abcdefghijklmnopqrstuvwxyz    "):
        return "".join(rng.choice(signs) for _ in range(size))

    labelled = rows + [(2000 + k, junk(300), lang, 1, 0) for k, lang in enumerate(["aa", "bb", "bb"])]
    model = language.fit_languages(spark.createDataFrame(labelled, SCHEMA))
    strange = [junk(size) for size in (60, 300, 3000, 100_000)] + [
        junk(400, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
        "Huomenna l\u00e4hdemme j\u00e4rvelle ja illalla l\u00e4mmit\u00e4mme saunan"]
    clean = ["malae kanoi", "rutia", "krrno pflingu", "schtza w\u00fcste"]
    found = language.identify(spark.createDataFrame(list(enumerate(strange + clean)), "doc_id long, text string"), model)
    assert [r.lang_rejected for r in found.orderBy("doc_id").collect()] == [True] * len(strange) + [False] * len(clean)


def test_a_language_in_two_scripts_has_a_centroid_for_each():
    # Made-up vectors: two groups and one odd row.
    rows = np.zeros((101, 6), np.float32)
    rows[:60, 0], rows[60:100, 1], rows[100, 2] = 1, 1, 1
    assert sorted(language._clustered(rows, 3).round().argmax(axis=1)) == [0, 1]


def test_models_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "some text", "aa", 1, 0)], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert language.identify(docs, language.fit_languages(none)).first().lang_pred == "und"
    assert quality.quality_scores(docs, quality.fit_quality(none)).first().score == 0.5
    assert toxicity.toxicity_scores(docs, toxicity.fit_toxicity(none)).first().toxic < 0.5
    assert quality.quality_scores(none, quality.fit_quality(docs)).count() == 0
    assert language.identify(none, language.fit_languages(docs)).count() == 0
