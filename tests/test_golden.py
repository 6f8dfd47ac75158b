"""Hand-worked examples: a six-row prediction table and the published 12-class split."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from labelfold.operators import curves, dataset, metrics
from labelfold.operators.scoring import with_top_prediction

# Made-up scores: an arg-max tie (item 2), tied ROC scores and a class never predicted (c).
SIX_ROWS = [
    (1, "a", 0.7, 0.2, 0.1),
    (2, "a", 0.4, 0.4, 0.2),
    (3, "a", 0.2, 0.7, 0.1),
    (4, "b", 0.1, 0.8, 0.1),
    (5, "b", 0.4, 0.3, 0.3),
    (6, "c", 0.2, 0.5, 0.3),
]


@pytest.fixture(scope="module")
def six(spark):
    rows = [("m", str(i), t, {"a": a, "b": b, "c": c}) for i, t, a, b, c in SIX_ROWS]
    df = spark.createDataFrame(rows, "model string, item_id string, true_label string, scores map<string,double>")
    return with_top_prediction(df)


@pytest.fixture(scope="module")
def classes(spark):
    return spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "label string, label_idx int")


def close(x, y):
    return x is not None and abs(x - float(y)) < 1e-12


def test_argmax_ties_go_to_smallest_label(six):
    got = {r["item_id"]: r["predicted_label"] for r in six.collect()}
    assert got == {"1": "a", "2": "a", "3": "b", "4": "b", "5": "a", "6": "b"}


def test_class_report(six, classes):
    rows = {r["label"]: r for r in metrics.class_report(six, classes).collect()}
    expected = {
        "a": (Fraction(2, 3), Fraction(2, 3), Fraction(2, 3), 3),
        "b": (Fraction(1, 3), Fraction(1, 2), Fraction(2, 5), 2),
        "c": (0, 0, 0, 1),
    }
    for label, (p, r, f1, support) in expected.items():
        row = rows[label]
        assert close(row["precision"], p) and close(row["recall"], r) and close(row["f1"], f1)
        assert row["support"] == support


def test_report_averages(six, classes):
    avgs = {r["average"]: r for r in metrics.report_averages(metrics.class_report(six, classes)).collect()}
    assert close(avgs["macro"]["precision"], Fraction(1, 3))
    assert close(avgs["macro"]["recall"], Fraction(7, 18))
    assert close(avgs["macro"]["f1"], Fraction(16, 45))
    assert close(avgs["weighted"]["precision"], Fraction(4, 9))
    assert close(avgs["weighted"]["recall"], Fraction(1, 2))
    assert close(avgs["weighted"]["f1"], Fraction(7, 15))
    assert close(avgs["micro"]["recall"], Fraction(1, 2))
    assert close(metrics.accuracy(six).first()["accuracy"], Fraction(1, 2))


def test_auc_and_average_precision(six, classes):
    ovr = curves.one_vs_rest(six, classes)
    aucs = {r["label"]: r["auc"] for r in curves.roc_auc(ovr).collect()}
    assert close(aucs["a"], Fraction(7, 9)) and close(aucs["b"], Fraction(5, 8)) and close(aucs["c"], Fraction(9, 10))
    assert close(curves.macro_auc(curves.roc_auc(ovr)).first()["macro_auc"], Fraction(829, 1080))
    aps = {r["label"]: r["average_precision"] for r in curves.average_precision(ovr).collect()}
    assert close(aps["a"], Fraction(34, 45)) and close(aps["b"], Fraction(7, 10)) and close(aps["c"], Fraction(1, 2))
    approx = {r["label"]: r["auc_approx"] for r in curves.approx_roc_auc(ovr).collect()}
    for label, value in aucs.items():
        assert abs(approx[label] - value) <= 0.005


def test_thinned_roc_points(six, classes):
    curve = curves.roc_curve(curves.one_vs_rest(six, classes)).orderBy("label", "point").collect()
    points = {}
    for r in curve:
        points.setdefault(r["label"], []).append((r["fp"], r["tp"]))
    assert points["a"] == [(0, 0), (0, 1), (2, 3), (3, 3)]
    assert points["b"] == [(0, 0), (0, 1), (3, 1), (3, 2), (4, 2)]
    assert points["c"] == [(0, 0), (1, 1), (2, 1), (5, 1)]


def test_class_without_rows_has_null_auc(spark, six):
    classes = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 3)], "label string, label_idx int")
    ovr = curves.one_vs_rest(six, classes)
    aucs = {r["label"]: r["auc"] for r in curves.roc_auc(ovr).collect()}
    assert aucs["d"] is None
    assert curves.macro_auc(curves.roc_auc(ovr)).first()["macro_auc"] is None
    report = {r["label"]: r for r in metrics.class_report(six, classes).collect()}
    assert report["d"]["precision"] == 0.0 and report["d"]["f1"] == 0.0


PUBLISHED = {
    "adho mukha svanasana": (69, 55), "balasana": (71, 56), "bhujangasana": (73, 58),
    "natarajasana": (72, 57), "padmasana": (68, 54), "phalakasana": (57, 45), "ustrasana": (87, 69),
    "utkatasana": (73, 58), "virabhadrasana i": (54, 43), "virabhadrasana ii": (55, 44),
    "virabhadrasana iii": (61, 48), "vriksasana": (62, 49),
}


def test_published_split_counts_and_batches(spark):
    rows = [(f"{label}/img_{i:03d}.jpg", label) for label, (n, _) in PUBLISHED.items() for i in range(n)]
    items = spark.createDataFrame(rows, "item_id string, label string")
    split = dataset.stratified_split(items, 0.8, 42)
    got = {r["label"]: r["n"] for r in split.filter(F.col("split") == "train").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert got == {label: train for label, (_, train) in PUBLISHED.items()}
    assert split.count() == 802 and split.filter(F.col("split") == "test").count() == 166
    batches = dataset.assign_batches(split.filter(F.col("split") == "train"), 64)
    assert batches.select("label", "batch_no").distinct().count() == 13


def test_cut_is_computed_in_double_precision(spark):
    rows = [(f"x/{i}", "x") for i in range(90)] + [("y/only", "y")]
    split = dataset.stratified_split(spark.createDataFrame(rows, "item_id string, label string"), 0.7, 42)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts[("x", "train")] == 62
    assert counts[("y", "test")] == 1 and ("y", "train") not in counts


def test_rank_does_not_depend_on_partitioning(spark):
    rows = [(f"k/{i}", "k") for i in range(500)]
    one = dataset.seeded_shuffle(spark.createDataFrame(rows, "item_id string, label string").coalesce(1))
    many = dataset.seeded_shuffle(spark.createDataFrame(rows, "item_id string, label string").repartition(7))
    assert sorted(one.collect()) == sorted(many.collect())
    assert sorted(r["rank"] for r in one.collect()) == list(range(1, 501))


def test_wide_matrix_and_display_names(spark, six, classes):
    from labelfold.operators import dataset as ds

    wide = metrics.confusion_matrix_wide(metrics.confusion_matrix(six, classes), ["a", "b", "c"]).collect()
    assert [(r["true_label"], r["a"], r["b"], r["c"]) for r in wide] == [("a", 2, 1, 0), ("b", 1, 1, 0), ("c", 0, 1, 0)]
    catalog = spark.createDataFrame([("a", "Alfa", True), ("b", None, True)], "label string, display_name string, in_scope boolean")
    named = ds.with_display_names(six.select("item_id", "true_label", "predicted_label"), catalog,
                                  {"true_label": "true_display", "predicted_label": "predicted_display"})
    got = {r["item_id"]: (r["true_display"], r["predicted_display"]) for r in named.collect()}
    assert got["1"] == ("Alfa", "Alfa") and got["4"] == ("b", "b") and got["6"] == ("c", "b")


def test_caller_predictor_scores_in_tasks(spark):
    import numpy as np

    from labelfold.operators.models import score_with_predictor

    rows = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 2.0])], "item_id string, features array<double>")

    def predict(matrix):
        e = np.exp(matrix)
        return e / e.sum(axis=1, keepdims=True)

    got = {r["item_id"]: r for r in score_with_predictor(rows, predict, ["p", "q"]).collect()}
    assert got["x"]["predicted_label"] == "p" and got["y"]["predicted_label"] == "q"
    assert abs(got["y"]["confidence"] - np.exp(2) / (1 + np.exp(2))) < 1e-12
