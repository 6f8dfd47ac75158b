"""Model jobs: naive Bayes parameters by hand, accuracy floors, the bounded retraining search."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelfold.plans import inputs, training


@pytest.fixture(scope="module")
def feature_rows(spark, tables):
    return training.image_features(spark, tables).collect()


def test_naive_bayes_parameters(spark, tables, feature_rows):
    train = [r for r in feature_rows if r["split"] == "train"]
    labels = sorted({r["label"] for r in train})
    n, k, d = len(train), len(labels), 12
    got = {r["label"]: r for r in training.train_naive_bayes(spark, tables).collect()}
    assert set(got) == set(labels)
    for label in labels:
        rows = np.array([r["features"] for r in train if r["label"] == label])
        sums = rows.sum(axis=0)
        assert got[label]["n_train"] == len(rows)
        assert math.isclose(got[label]["log_prior"], math.log((len(rows) + 1) / (n + k)), rel_tol=1e-12)
        expected = np.log((sums + 1) / (sums.sum() + d))
        assert np.allclose(got[label]["log_theta"], expected, rtol=1e-10, atol=1e-12)


def test_logistic_regression_accuracy(spark, tables, feature_rows):
    got = training.train_logistic_regression(spark, tables)
    rows = got.collect()
    tests = {r["item_id"] for r in feature_rows if r["split"] == "test"}
    assert {r["item_id"] for r in rows} == tests
    train_labels = {r["label"] for r in feature_rows if r["split"] == "train"}
    assert all(r["predicted_label"] in train_labels and 0 < r["confidence"] <= 1 for r in rows)
    assert sum(r["label"] == r["predicted_label"] for r in rows) / len(rows) >= 0.85


def test_scoring_by_name_trains_nothing(spark, tables, feature_rows, tmp_path, monkeypatch):
    registry, out = str(tmp_path / "models"), str(tmp_path / "out")
    assert training.publish_classifier(spark, tables, registry, "other") == 1
    with pytest.raises(LookupError, match="unknown"):
        training.score_collection(spark, tables, registry, "unknown")
    monkeypatch.setattr(training.models, "fit_logistic_regression", None)
    rows = training.score_collection(spark, tables, registry, "other", out).collect()
    items = {r["item_id"] for r in inputs.items(spark, tables).select("item_id").collect()}
    failed = {r["item_id"] for r in spark.read.parquet(f"{out}/undecodable").collect()}
    scored = {r["item_id"]: r for r in rows}
    assert len(scored) == len(rows) and failed and set(scored) == items - failed
    assert {i: r["split"] for i, r in scored.items() if r["split"]} == {r["item_id"]: r["split"] for r in feature_rows}
    trained = {r["label"] for r in feature_rows if r["split"] == "train"}
    for r in rows:
        assert set(r["scores"]) == trained and math.isclose(sum(r["scores"].values()), 1, abs_tol=1e-6)
        assert (r["confidence"], r["predicted_label"]) == min((r["scores"][k], k) for k in trained if r["scores"][k] == max(r["scores"].values()))
    test = [r for r in rows if r["split"] == "test"]
    assert sum(r["label"] == r["predicted_label"] for r in test) >= 0.85 * len(test)
    chosen = training.batch_score_items(spark, tables, "other", registry).collect()
    assert {r["item_id"]: r["scores"] for r in chosen} == {i: r["scores"] for i, r in scored.items() if r["split"]}


def test_review_leaves_out_suspects_then_copies(spark):
    rows = [("a/1", "a", "x"), ("a/2", "a", "x"), ("b/1", "b", "x"), ("a/3", "a", "y"), ("a/4", "a", "z"), ("a/5", "a", "z")]
    train = spark.createDataFrame(rows, "item_id string, label string, content_sha256 string")
    suspects = spark.createDataFrame([("a/1",), ("a/3",), ("c/9",)], "item_id string")
    found = {r["item_id"]: r["reason"] for r in training.reviewed_training_items(train, suspects).collect()}
    assert found == {
        "a/1": "persistent_error", "a/3": "persistent_error", "a/2": None, "b/1": "duplicate", "a/4": None, "a/5": "duplicate"
    }


def test_language_features_count_letters(spark):
    from labelfold.operators.text import letter_counts

    # Made-up text: only the first 12 characters count, after lower-casing.
    row = spark.createDataFrame([("Aab ZZZ xyzq-extra letters",)], "text string").select(
        letter_counts(F.col("text"), 12).alias("c")
    ).first()
    counts = dict(zip("abcdefghijklmnopqrstuvwxyz", row["c"]))
    assert counts["a"] == 2 and counts["b"] == 1 and counts["z"] == 4 and counts["q"] == 1 and counts["e"] == 0


def test_training_and_scoring_decode_once(spark, tables, monkeypatch):
    decode, calls = training.features.decode_images, []
    monkeypatch.setattr(training.features, "decode_images", lambda items: calls.append(1) or decode(items))
    assert training.batch_score_items(spark, tables).where("scores is null").isEmpty()
    assert len(calls) == 1
