"""Outputs written and read again: prediction files, summaries and named versions."""

from __future__ import annotations

import pytest

from labelfold.operators.scoring import densify_scores
from labelfold.sources.predictions_csv import read_predictions_csv, write_predictions_csv
from labelfold.sources.summary_json import SUMMARY_SCHEMA, read_summary_json, summary_rows, write_summary_json

PREDICTIONS = "model string, item_id string, true_label string, predicted_label string, confidence double, scores map<string,double>"
# Labels made up to differ by outer spaces and case alone.
LABELS = ["Tree", "tree", "tree ", " tree", 'a "b", c']


def test_labels_survive_prediction_files(spark, tmp_path):
    rows = [
        ("m 1", f"{true}/{k}.jpg", true, predicted, 0.5 + k / 10, {label: (k + place) / 16 for place, label in enumerate(LABELS)})
        for k, (true, predicted) in enumerate(zip(LABELS, LABELS[1:] + LABELS[:1]))
    ]
    rows.append(("m2", "x/9.jpg", "tree", "tree", 1.0, {"tree": 1.0, "elsewhere": 0.25}))
    rows.append(("m2", "x/8.jpg", "tree", None, None, {}))
    folder = str(tmp_path / "predictions")
    write_predictions_csv(spark.createDataFrame(rows, PREDICTIONS), LABELS, folder)
    read = {r["image"]: tuple(r) for r in read_predictions_csv(spark, folder).collect()}
    assert read == {r[1]: (*r[:5], {label: r[5].get(label, 0.0) for label in LABELS}) for r in rows}


def test_dense_scores(spark):
    rows = spark.createDataFrame([("m", "a/1", "a", "b", 0.7, {"b": 0.7, "other": 0.9})], PREDICTIONS)
    wide = densify_scores(rows, ["a", "b"], ["item_id"])
    assert wide.columns == ["item_id", "prob_a", "prob_b"] and tuple(wide.first()) == ("a/1", 0.0, 0.7)


def test_summaries_keep_nulls_and_accents(spark, tmp_path):
    metrics = {"precision": 0.5, "recall": 0.25, "f1": 1 / 3, "auc": None, "support": 4}
    summary = spark.createDataFrame([("v1", 0.75, None, {"piña": metrics})], SUMMARY_SCHEMA)
    folder = tmp_path / "summary"
    write_summary_json(summary, str(folder))
    text = "".join(file.read_text(encoding="utf-8") for file in folder.glob("*.json"))
    assert "piña" in text and '"macro_auc":null' in text and '"auc":null' in text
    read = read_summary_json(spark, str(folder))
    assert read.collect() == summary.collect()
    assert [tuple(r) for r in summary_rows(read).collect()] == [("v1", "piña", 0.75, None, 0.5, 0.25, 1 / 3, None, 4)]
