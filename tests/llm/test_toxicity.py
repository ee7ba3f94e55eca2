"""Toxicity scores against held-out labels."""

import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripyard.llm.toxicity import document_toxicity, fit_label_model, score_toxicity


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(lang, "doc_id").collect()
    found, toxic, english = (np.array(x) for x in zip(*((r.predicted, r.toxic, r.lang == "en") for r in rows)))
    # The other languages have only a few dozen toxic texts to learn from here.
    assert len(rows) > 500 and found[(toxic == 1) & english].mean() >= 0.85
    assert found[toxic == 1].mean() >= 0.7 and toxic[found == 1].mean() >= 0.95


def test_label_model_recovers_planted_rates():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.2
    rates = np.array([[0.7, 0.02], [0.6, 0.05], [0.5, 0.01], [0.6, 0.03]])
    votes = (rng.random((20_000, 4)) < np.where(truth[:, None], rates[:, 0], rates[:, 1])).astype(int)
    votes = np.hstack([votes, votes[:, :1]])  # a voter that only repeats the first
    patterns, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = fit_label_model(patterns, counts.astype(float), 0.2)[index.ravel()]
    assert ((chance > 0.5) == truth).mean() > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "x"), (2, ""), (3, "you idiot")], "doc_id long, text string")
    docs = docs.withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (None, 1), (9, None)], "doc_id long, toxic long")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs, labels.limit(0)).count() == 5
