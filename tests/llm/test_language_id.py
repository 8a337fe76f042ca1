"""Language models: probabilities add up, held-out accuracy, odd rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickpulse.llm.language_id import build_models, characters, fit, identified_documents, language_report, packed, predicted, rejection_limits
from tests.llm.corpus import odd_rows, table


def test_probabilities_of_all_next_characters_add_to_one():
    text = "the cat sat on the mat, then the cat ran"
    grams, n = np.unique(packed(characters(text)), return_counts=True)
    models = build_models(pd.DataFrame({"lang": "en", "gram": grams.view(np.int64), "count": n}))

    def probability(context, code):
        gram = packed(np.array([*map(ord, context), code], np.uint16))[-1:]
        return np.exp(models.log_scores(gram)[0])

    known = {*map(ord, text)} - {ord(",")}
    for context in ("the", "xat", "qqq"):
        total = sum(probability(context, code) for code in known)
        assert abs(total + ((1 << 16) - len(known)) * probability(context, 0x4E00) - 1) < 1e-4


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    report = language_report(docs).join(docs.select("doc_id", "lang", F.length("text").alias("n")), "doc_id").filter("held_out and n > 60")
    right = report.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert report.filter("rejected").count() < 0.03 * report.count()


def test_long_joins_of_clean_texts_are_kept(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    models = fit(docs.filter("doc_id % 3 != 1"))
    # Texts of one kind can differ a little from the usual all along.
    models.expected, models.excess = models.expected - 0.1, np.minimum(models.excess, 7)
    joined = docs.filter("doc_id % 3 = 1").groupBy("lang").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    assert joined.select(predicted(models).alias("p")).filter("p.rejected").count() == 0


def test_odd_rows(spark):
    docs = table(spark, odd_rows())
    by_id = {r.doc_id: r for r in language_report(docs).collect()}
    assert {by_id[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in by_id.values())
    assert language_report(docs.limit(0)).count() == 0
    assert identified_documents(docs).columns == docs.columns
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_report(unlabelled).collect()} == {"und"}


def test_languages_with_few_texts_reject_too(spark):
    many = pd.DataFrame({"lang": "en", "entropy": np.linspace(1, 2, 50), "size": 100.0})
    few = pd.DataFrame({"lang": "fi", "entropy": [2.5, 2.6], "size": 100.0})
    expected, excess = rejection_limits(["en", "fi", "sv"], pd.concat([many, few]))
    assert np.isfinite(excess).all() and expected[1] == 2.6 and 1.4 < expected[2] < 1.6
    docs = table(spark, [(i, f"the cat number {i} sat on the mat and saw a dog") for i in range(12)] + [(50, "漢字仮名交文章 日本語 " * 9)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 50, "en"))
    assert {r.doc_id for r in identified_documents(docs).collect()} == set(range(12))
