"""How much accuracy and F1 could differ on another test set of the same size (bootstrap intervals)."""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.operators.dataset import class_array
from labelfold.operators.metrics import pair_counts

# Ship this module's code with the task, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 8000
_AT_ONCE = 500


def _f1(counts: np.ndarray, true: np.ndarray, predicted: np.ndarray, n_classes: int) -> np.ndarray:
    """F1 of each class for every row of pair ``counts``, whose labels are given as places in the class list."""
    scores = np.zeros((len(counts), n_classes))
    for k in range(n_classes):
        hits = counts[:, (true == k) & (predicted == k)].sum(axis=1)
        either = counts[:, true == k].sum(axis=1) + counts[:, predicted == k].sum(axis=1)
        scores[:, k] = 2 * hits / np.maximum(either, 1)
    return scores


def _intervals(pairs: pd.DataFrame) -> pd.DataFrame:
    """Intervals of one model from its few distinct pairs of true and predicted label."""
    pairs = pairs.sort_values(["true_label", "predicted_label"])
    model, classes = pairs["model"].iloc[0], list(pairs["classes"].iloc[0])
    places = {label: k for k, label in enumerate(classes)}
    true, predicted = (np.array([places.get(label, -1) for label in pairs[c]]) for c in ("true_label", "predicted_label"))
    right = (pairs["true_label"] == pairs["predicted_label"]).to_numpy()
    counts = pairs["n"].to_numpy()
    n = int(counts.sum())
    draw = np.random.default_rng(zlib.crc32(model.encode()))

    def measure(rows: np.ndarray) -> np.ndarray:
        f1 = _f1(rows, true, predicted, len(classes))
        return np.column_stack([rows[:, right].sum(axis=1) / n, f1.mean(axis=1), f1])

    # Drawing n predictions with replacement is drawing how often each distinct pair occurs.
    resampled = np.concatenate([measure(draw.multinomial(n, counts / n, _AT_ONCE)) for _ in range(RESAMPLES // _AT_ONCE)])
    lower, upper = np.quantile(resampled, [0.025, 0.975], axis=0, method="inverted_cdf")
    return pd.DataFrame({
        "model": model, "metric": ["accuracy", "macro_f1", *["f1"] * len(classes)], "label": [None, None, *classes],
        "n": n, "value": measure(counts[None])[0], "lower": lower, "upper": upper,
    })


def metric_intervals(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and F1 per class of each model, with a 95% interval over resampled test sets.

    Predictions are first counted by true and predicted label, so a resample costs the same whatever their number.
    """
    pairs = pair_counts(predictions).withColumn("classes", class_array(classes))
    fields = "model string, metric string, label string, n long, value double, lower double, upper double"
    return pairs.select("model", "true_label", "predicted_label", F.col("n").cast("long"), "classes").groupBy("model").applyInPandas(_intervals, fields)
