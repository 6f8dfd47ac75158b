"""Intervals, unseen images, learning curve and cross-validation, recomputed plainly from collected rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from labelfold.operators import metrics
from labelfold.operators.intervals import metric_intervals
from labelfold.plans import evaluation, inputs, training


def f1_of(pairs, label) -> float:
    hits = sum(t == p == label for t, p in pairs)
    either = sum(t == label for t, _ in pairs) + sum(p == label for _, p in pairs)
    return 2 * hits / either if either else 0.0


def test_intervals_cover_resampled_test_sets(spark):
    # Made-up predictions: a class outside the list, one never predicted, and few rows.
    pairs = [("a", "a")] * 30 + [("a", "b")] * 6 + [("b", "b")] * 9 + [("b", "z")] * 2 + [("z", "z")] * 3 + [("c", "a")] * 2
    rows = [("m", f"{k}", t, p) for k, (t, p) in enumerate(pairs)]
    preds = spark.createDataFrame(rows, "model string, item_id string, true_label string, predicted_label string").repartition(3)
    classes = spark.createDataFrame([(label,) for label in "abcd"], "label string")
    found = {(r.metric, r.label): r for r in metric_intervals(preds, classes).collect()}
    assert found == {(r.metric, r.label): r for r in metric_intervals(preds.repartition(5), classes).collect()}
    averages = metrics.report_averages(metrics.class_report(preds, classes)).where("average = 'macro'").first()
    assert math.isclose(found["macro_f1", None].value, averages.f1)

    measures = {("accuracy", None): lambda d: sum(t == p for t, p in d) / len(d)}
    measures |= {("f1", label): (lambda d, label=label: f1_of(d, label)) for label in "abcd"}
    measures["macro_f1", None] = lambda d: sum(f1_of(d, label) for label in "abcd") / 4
    assert set(found) == set(measures)
    draw = np.random.default_rng(1)
    samples = [[pairs[k] for k in draw.integers(0, len(pairs), len(pairs))] for _ in range(3000)]
    for key, measure in measures.items():
        values, r = np.array([measure(s) for s in samples]), found[key]
        assert math.isclose(r.value, measure(pairs)) and r.n == len(pairs)
        assert (values < r.lower - 1e-9).mean() <= 0.04 and (values <= r.lower + 1e-9).mean() >= 0.01
        assert (values > r.upper + 1e-9).mean() <= 0.04 and (values >= r.upper - 1e-9).mean() >= 0.01


def test_unseen_images_by_their_bytes(spark, tables):
    content = {r.path: hashlib.sha256(r.content).digest() for r in inputs.files(spark, tables).select("path", "content").collect()}
    versions = {r.model: r for r in inputs.versions(spark, tables).collect()}
    uploads = inputs.uploads(spark, tables).collect()
    seen = {
        (m, content[u.path]) for m, v in versions.items() for u in uploads
        if u.project == v.project and u.status in ("OK", "OKDuplicate") and u.uploaded_at < v.trained_at and u.path in content
    }
    parts = defaultdict(lambda: ([], []))
    for r in inputs.predictions(spark, tables).select("model", "item_id", "true_label", "predicted_label").collect():
        if r.model in versions:
            parts[r.model][(r.model, content[inputs.IMAGE_ROOT + r.item_id]) in seen].append((r.true_label, r.predicted_label))
    labels = [r.label for r in inputs.classes(spark, tables).collect()]
    found = {(r.model, r.label): r for r in evaluation.evaluate_on_unseen_images(spark, tables).collect()}
    assert set(found) == {(m, label) for m in parts for label in labels} and any(s for _, s in parts.values())
    for (model, label), r in found.items():
        unseen, known = parts[model]
        assert (r.support, r.n_seen) == (sum(t == label for t, _ in unseen), sum(t == label for t, _ in known))
        assert math.isclose(r.f1, f1_of(unseen, label))
        for share, part in ((r.accuracy_unseen, unseen), (r.accuracy_seen, known)):
            assert share is None if not part else math.isclose(share, sum(t == p for t, p in part) / len(part))


@pytest.fixture(scope="module")
def feature_rows(spark, tables):
    return training.image_features(spark, tables).select("item_id", "label", "split").collect()


def test_learning_curve(spark, tables, feature_rows):
    sizes = Counter((r.label, r.split) for r in feature_rows)
    rows = training.learning_curve(spark, tables).collect()
    assert Counter(r.share for r in rows) == dict.fromkeys(training.LEARNING_SHARES, len(inputs.classes(spark, tables).collect()))
    for r in rows:
        assert (r.n_train, r.support) == (math.ceil(r.share * sizes[r.label, "train"]), sizes[r.label, "test"])
    accuracy = {r.share: r.accuracy for r in rows}
    assert accuracy[1.0] >= 0.85 and accuracy[1.0] > accuracy[1 / 16]


def test_cross_validation(spark, tables, feature_rows, tmp_path):
    content = {r.item_id: hashlib.sha256(r.content).hexdigest() for r in inputs.items(spark, tables).select("item_id", "content").collect()}
    rows = training.cross_validate_collection(spark, tables, output=str(tmp_path)).collect()
    assert {r.item_id for r in rows} == {r.item_id for r in feature_rows} and len(rows) == len(feature_rows)
    same = defaultdict(set)
    for r in rows:
        assert r.fold == int(content[r.item_id][:8], 16) % 5
        same[content[r.item_id]].add((r.predicted_label, r.confidence))
    assert all(len(answers) == 1 for answers in same.values())
    ranked = sorted(rows, key=lambda r: (r.label_probability, r.item_id.encode()))
    assert [r.review_rank for r in ranked] == list(range(1, len(rows) + 1))
    assert sum(r.label == r.predicted_label for r in rows) >= 0.85 * len(rows)
    folds = spark.read.parquet(f"{tmp_path}/fold_accuracy").collect()
    assert {f.fold: f.n for f in folds} == Counter(r.fold for r in rows)
