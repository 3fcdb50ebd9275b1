"""Language identification: held-out accuracy and texts that no language claims."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchscope.llm import language_id as li
from matchscope.llm.queries import held_out
from tests.conftest import DATA_ROOT


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(DATA_ROOT, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(documents):
    return li.train_on_sample(documents, ~held_out(3, 1))


def test_held_out_accuracy(documents, model):
    rows = li.predict_language(documents.where(held_out(3, 1)), model).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) > 0.98
    assert sum(r["rejected"] for r in rows) / len(rows) < 0.01
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(odd_docs, no_docs, model):
    rows = li.predict_language(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        if not any(c.isalpha() for c in r["text"] or ""):
            assert (r["lang_pred"], r["score"], r["rejected"]) == ("und", 0.0, True)
        else:
            assert r["lang_pred"] in model.languages
    assert li.predict_language(no_docs, model).count() == 0


def test_unknown_script_is_rejected(spark, model):
    docs = spark.createDataFrame([(1, "дуже давно жили собі дід та баба")], "doc_id long, text string")
    assert li.predict_language(docs, model).first()["rejected"]


def test_no_labels(no_docs):
    with pytest.raises(ValueError):
        li.train_on_sample(no_docs, F.lit(True))


def test_numbers_and_signs_are_no_letters(spark, model):
    docs = spark.createDataFrame([(n, t) for n, t in enumerate("½ ² ① Ⅷ _ 7".split())], "doc_id long, text string")
    assert {r["lang_pred"] for r in li.predict_language(docs, model).collect()} == {"und"}


def test_nothing_to_learn_from(odd_docs, no_docs):
    assert li.train_if_labelled(no_docs, F.lit(True)) is None
    assert li.predict_language(no_docs, None).count() == 0
    rows = li.predict_language(odd_docs, None).collect()
    assert {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0.0)}
    assert all(r["rejected"] != any(c.isalpha() for c in r["text"] or "") for r in rows)
