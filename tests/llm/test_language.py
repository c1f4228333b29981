"""Language identification: held-out accuracy, the kernel by its definition, odd rows."""

import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookupforge.llm import language, queries

# Made-up texts for the test.
ENGLISH = ["the cat and the dog", "this is what they think", "where there is smoke", "the weather then"]
GERMAN = ["der hund und die katze", "ich denke nicht", "schnee auf dem dach", "zwischen den zeilen"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, "en") for text in ENGLISH] + [(text, "de") for text in GERMAN] + [
        ("the the the", None), (None, "en"), ("", "de"), ("123 456", "en"), ("the cat and the dog", "en")]
    return language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), "lang")


def test_odd_texts_have_a_defined_result(spark, model):
    texts = [None, "", "  12 3.4 !", "the", "The dog. " * 200_000, "und der schnee", "é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language.identify(rows.withColumn("score", F.lit("replaced")), model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found][:6] == ["und", "und", "und", "en", "en", "de"]
    assert [row.score for row in found][:3] == [0, 0, 0] and all(0 <= row.score <= 1 for row in found)
    assert found[6].lang_pred in model.languages and found[4].text == texts[4]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([("abc", None)], "text string, lang string")
    row, = language.identify(none, language.fit_languages(none, "lang")).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_runs_are_those_of_the_whole_text(monkeypatch):
    runs, text = language._Runs(), "Straße über den Fluß, ÀÉ 🙂"
    whole = runs(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 3)
    assert np.array_equal(runs(text), whole)
    monkeypatch.undo()
    spaced = f" {text.lower()} "
    different = {spaced[i:i + n] for n, i in product(range(1, 5), range(len(spaced))) if i + n <= len(spaced)}
    assert len(whole) == pytest.approx(len(different), abs=2)  # two runs may share a bucket
    assert np.isin(whole, runs(text + " " + text)).all()


def test_scores_equal_kernel_sums(spark):
    """With every text a landmark, predictions are those of kernel ridge regression itself."""
    texts, labels = ENGLISH + GERMAN, ["en"] * 4 + ["de"] * 4
    model = language.fit_languages(spark.createDataFrame(list(zip(texts, labels)), "text string, lang string"), "lang",
                                   penalty=1e-2)
    held = [set(language._Runs()(text)) for text in texts]
    kernel = np.array([[len(a & b) / np.sqrt(len(a) * len(b)) for b in held] for a in held])
    targets = np.array([[label == name for name in ("de", "en")] for label in labels], dtype=float)
    expected = kernel @ np.linalg.solve(kernel + 1e-2 * len(texts) * np.eye(len(texts)), targets)
    found = [model.weights[sorted(runs)].sum(axis=0) / np.sqrt(len(runs)) for runs in held]
    assert np.allclose(found, expected, atol=1e-3)


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = queries.table(spark, folder, "documents").select("doc_id", "lang")
    scored = queries.predicted_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right, total = scored.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.98 * total
