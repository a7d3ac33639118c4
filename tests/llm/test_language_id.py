from __future__ import annotations

from promokit.llm import language_id
from tests.llm.corpus import documents, odd_rows


def test_held_out_accuracy(spark, data_dir):
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(labels, "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_unknown_texts_are_rejected(spark):
    languages = {"en": b"the word and the other words of a long text", "de": b"das wort und der text"}
    found = language_id.identify(documents(spark, odd_rows() + [(9, "12 34 !?")], extra=True), languages).collect()
    unknown = {r.doc_id for r in found if r.language.lang == "und"}
    assert unknown == {1, 2, 3, 9}
    assert not any(r.language.accepted for r in found if r.doc_id in unknown)


def test_without_labels_everything_is_unknown(spark):
    labelled = spark.createDataFrame([("text", None)], "text string, lang string")
    languages = language_id.fit_languages(labelled)
    assert languages == {}
    assert [r.language.lang for r in language_id.identify(documents(spark, [(1, "text")]), languages).collect()] == ["und"]
