"""Property tests: split completeness, partition independence, metric identities, ROC shape."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelfold.operators import curves, dataset, metrics

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

labels = st.sampled_from(["a", "b", "c", "d"])
scores = st.integers(min_value=0, max_value=20).map(lambda v: v / 20)


@SETTINGS
@given(st.lists(labels, min_size=1, max_size=60), st.floats(min_value=0.05, max_value=0.95))
def test_split_is_disjoint_complete_and_exact(spark, items, ratio):
    rows = [(f"{label}/{i}", label) for i, label in enumerate(items)]
    split = dataset.stratified_split(spark.createDataFrame(rows, "item_id string, label string"), ratio, 7)
    got = split.collect()
    assert sorted(r["item_id"] for r in got) == sorted(r[0] for r in rows)
    for label in set(items):
        n = items.count(label)
        train = sum(1 for r in got if r["label"] == label and r["split"] == "train")
        assert train == math.floor(n * ratio)


@SETTINGS
@given(st.lists(st.tuples(labels, labels, scores, scores, scores, scores), min_size=2, max_size=40),
       st.integers(min_value=1, max_value=6))
def test_metrics_survive_repartitioning_and_identities(spark, rows, parts):
    data = [
        ("m", str(i), t, {"a": sa, "b": sb, "c": sc, "d": sd}, p)
        for i, (t, p, sa, sb, sc, sd) in enumerate(rows)
    ]
    schema = "model string, item_id string, true_label string, scores map<string,double>, predicted_label string"
    preds = spark.createDataFrame(data, schema)
    classes = spark.createDataFrame([(x, i) for i, x in enumerate("abcd")], "label string, label_idx int")
    one = metrics.class_report(preds.coalesce(1), classes).collect()
    many = metrics.class_report(preds.repartition(parts), classes).collect()
    assert sorted(one) == sorted(many)
    averages = {r["average"]: r for r in metrics.report_averages(metrics.class_report(preds, classes)).collect()}
    acc = metrics.accuracy(preds).first()["accuracy"]
    assert abs(averages["weighted"]["recall"] - acc) < 1e-12
    assert abs(averages["micro"]["recall"] - acc) < 1e-12

    ovr = curves.one_vs_rest(preds, classes)
    aucs = {r["label"]: r["auc"] for r in curves.roc_auc(ovr).collect()}
    shifted = ovr.withColumn("score", F.col("score") * 3.0 + 1.0)
    aucs_shifted = {r["label"]: r["auc"] for r in curves.roc_auc(shifted).collect()}
    for label, value in aucs.items():
        if value is None:
            assert aucs_shifted[label] is None
        else:
            assert abs(value - aucs_shifted[label]) < 1e-12
    curve = curves.roc_curve(ovr).orderBy("label", "point").collect()
    by_label = {}
    for r in curve:
        by_label.setdefault(r["label"], []).append(r)
    for label, points in by_label.items():
        assert [p["point"] for p in points] == list(range(len(points)))
        assert all(a["fp"] <= b["fp"] and a["tp"] <= b["tp"] for a, b in zip(points, points[1:]))
        area = sum((b["fp"] - a["fp"]) * (a["tp"] + b["tp"]) / 2 for a, b in zip(points, points[1:]))
        last = points[-1]
        if aucs[label] is not None:
            assert abs(area / (last["fp"] * last["tp"]) - aucs[label]) < 1e-9
