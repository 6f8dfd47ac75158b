"""The dense confusion matrix on rows built here."""

from labelfold.operators.metrics import confusion_matrix


def test_grid_counts_every_cell_also_for_a_missing_model(spark):
    rows = [("m", "a", "b"), ("m", "a", "b"), ("m", "b", "other"), (None, "b", "b"), ("m", "a", None)]
    predictions = spark.createDataFrame(rows, "model string, true_label string, predicted_label string")
    classes = spark.createDataFrame([("a", 0), ("b", 1)], "label string, class_idx int")
    cells = {(r.model, r.true_label, r.predicted_label): r.n for r in confusion_matrix(predictions, classes).collect()}
    expected = {(m, t, p): 0 for m in ("m", None) for t in "ab" for p in "ab"}
    assert cells == expected | {("m", "a", "b"): 2, (None, "b", "b"): 1}
