"""Quality, toxicity and language: held-out accuracy on the stored tables, and odd rows.

Texts written here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbeat import tables
from reelbeat.llm import language, quality, toxicity
from reelbeat.llm.common import WordTable, f1_cut

ODD = [(1, None), (2, ""), (3, "  \n "), (4, "123 !!"), (5, "word " * 50_000), (6, "plain words here"), (6, "plain words here")]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd texts with columns that clash with those the operators add."""
    rows = [(i, t, "x", 1.0, 2, "y") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score double, at int, lang_pred string")


def test_quality_held_out(spark, data_root):
    scored = quality.rank_documents(spark, f"{data_root}/sf0.1").where("held_out")
    right = scored.join(tables.load(spark, f"{data_root}/sf0.1", "labels"), "doc_id").select(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert right.first()[0] > 0.97


def test_toxicity_held_out(spark, data_root):
    scored = toxicity.flag_toxic_documents(spark, f"{data_root}/sf0.1").where("held_out")
    joined = scored.join(tables.load(spark, f"{data_root}/sf0.1", "labels"), "doc_id").select("toxic", "predicted").toPandas()
    assert (joined.toxic == joined.predicted).mean() > 0.97
    assert joined.predicted[joined.toxic == 1].mean() > 0.85


def test_language_held_out(spark, data_root):
    scored = language.identify_documents(spark, f"{data_root}/sf0.1").where("held_out")
    right = scored.join(tables.load(spark, f"{data_root}/sf0.1", "documents"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_odd_rows_have_scores(spark, odd_documents):
    labels = spark.createDataFrame([(1, 0, 0), (5, 1, 0), (6, 1, 1)], "doc_id long, quality int, toxic int")
    for scored in (
        quality.score_quality(odd_documents, quality.fit_quality(odd_documents, labels)),
        toxicity.score_toxicity(odd_documents, toxicity.fit_toxicity(odd_documents, labels)),
    ):
        rows = scored.collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)


def test_no_labels_and_no_documents(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    accepted = quality.score_quality(odd_documents, quality.fit_quality(odd_documents, none))
    assert accepted.where(F.col("score") < quality.ACCEPT_SCORE).count() == 0
    model = toxicity.fit_toxicity(odd_documents, none)
    assert toxicity.keep_clean(odd_documents, model).count() == len(ODD)
    assert toxicity.score_toxicity(odd_documents.limit(0), model).count() == 0


def test_labels_that_teach_no_words_reject_nothing(spark, odd_documents):
    labels = spark.createDataFrame([(4, 0), (5, 1), (6, 1)], "doc_id long, toxic int")
    assert toxicity.keep_clean(odd_documents, toxicity.fit_toxicity(odd_documents, labels)).count() == len(ODD)


def test_texts_without_letters_have_no_language(spark, odd_documents):
    model = language.fit_language(spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de")], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd_documents, model).collect()}
    assert [found[i] for i in (1, 2, 3, 4)] == ["und"] * 4 and found[6] in ("en", "de")
    assert model.predict(["the dogs", "katzen und hunde"], WordTable(model.word_scores))["lang_pred"] == ["en", "de"]


def maximal(scores: list[float]) -> list[tuple[int, int]]:
    """All maximal scoring segments by their definition: take the best one, go on left and right of it."""
    best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    start = -best[2]
    end = start - best[1]
    left, right = maximal(scores[:start]), maximal(scores[end:])
    return [*left, (start, end), *[(s + end, e + end) for s, e in right]]


def test_segments_match_their_definition():
    draw = np.random.default_rng(4)
    for _ in range(300):
        scores = [float(x) for x in draw.permutation(np.concatenate((2.0 ** -np.arange(1, 7), -(2.0 ** -np.arange(7, 12)) - draw.random(5))))]
        assert [(s, e) for s, e, _ in toxicity.segments(np.array(scores))] == maximal(scores)


def test_cut_splits_the_classes():
    assert f1_cut(np.array([1.0, 2, 3, 4]), np.array([0, 0, 1, 1])) == 2.5


def test_toxicity_is_calibrated_on_all_segments(spark, monkeypatch):
    # Made-up texts: "vile" stands for a toxic word, far enough apart for 70 segments.
    texts = [(i, ("vile " + f"c{i} " * 60) * 70 if i % 2 else f"w{i} fine w{i}") for i in range(120)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    seen = []
    monkeypatch.setattr(toxicity, "calibrate", lambda model, scanned, labels, counts: seen.extend(scanned))
    model = toxicity.fit_toxicity(documents, labels)
    scored = model.scan([t for _, t in texts], WordTable(model.word_score))
    assert sorted((n, len(found)) for n, found in seen) == sorted((n, len(found)) for n, found in scored)
    assert max(len(found) for _, found in seen) >= 70


def test_number_signs_are_no_letters():
    assert language.WORD.findall("½ ² Ⅷ 12 x² naïve 日本 ١٢ _a") == ["x", "naïve", "日本", "a"]


def test_words_of_texts_with_and_without_number_signs():
    for text in ("½ ² Ⅷ 12 x² naïve 日本 ١٢ _a", "Plain words, 3 of them_here", "ab½cd", ""):
        assert language.words_of(text) == language.WORD.findall(text.lower())
