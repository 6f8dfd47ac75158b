"""Error analysis of predictions: misclassified rows, error rates, top confusions, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelfold.operators.dataset import with_display_names


def misclassified(predictions: DataFrame) -> DataFrame:
    """Predictions whose predicted label differs from the true label (exact string comparison)."""
    return predictions.filter(F.col("predicted_label") != F.col("true_label"))


def persistent_errors(predictions: DataFrame, min_models: int = 2) -> DataFrame:
    """Items that at least ``min_models`` models predicted and all of them got wrong.

    ``agreed_label`` is what they all said instead, or null if they differ. Such items are likely misfiled.
    """
    per_item = predictions.groupBy("item_id", F.col("true_label").alias("label"), "split").agg(
        F.count(F.lit(1)).alias("n_models"),
        F.max(F.col("predicted_label") == F.col("true_label")).alias("_any_right"),
        F.min("predicted_label").alias("_least"),
        F.max("predicted_label").alias("_greatest"),
        F.avg("confidence").alias("mean_confidence"),
    )
    return per_item.where(~F.col("_any_right") & (F.col("n_models") >= min_models)).select(
        "item_id", "label", "split", "n_models",
        F.when(F.col("_least") == F.col("_greatest"), F.col("_least")).alias("agreed_label"), "mean_confidence",
    )


def error_rate(predictions: DataFrame) -> DataFrame:
    """Rows, errors and their ratio per model, in one aggregation."""
    agg = predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_label") != F.col("true_label")).alias("n_errors"),
    )
    return agg.withColumn("error_rate", F.col("n_errors").cast("double") / F.col("n"))


def top_confusions(predictions: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed error pairs per model, with display names for both sides.

    Ties are broken by true label, then predicted label, ascending. The ranking window runs over
    the aggregated pairs (at most K x K' per model), not over rows.
    """
    pairs = misclassified(predictions).groupBy("model", "true_label", "predicted_label").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("model").orderBy(F.col("n").desc(), "true_label", "predicted_label")
    top = pairs.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    named = with_display_names(top, catalog, {"true_label": "true_display", "predicted_label": "predicted_display"})
    return named.select("model", "rank", "true_label", "predicted_label", "n", "true_display", "predicted_display")


def class_error_rates(predictions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Errors, total and rate per model and true class, ranked by error count (not rate).

    Error-free classes are left out; ties rank by true label ascending.
    """
    per_class = predictions.groupBy("model", "true_label").agg(
        F.count_if(F.col("predicted_label") != F.col("true_label")).alias("n_errors"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n_errors") > 0)
    order = Window.partitionBy("model").orderBy(F.col("n_errors").desc(), "true_label")
    named = with_display_names(per_class, catalog, {"true_label": "display_name"})
    return named.select(
        "model",
        F.row_number().over(order).cast("int").alias("rank"),
        "true_label",
        "display_name",
        "n_errors",
        "n",
        (F.col("n_errors").cast("double") / F.col("n")).alias("error_rate"),
    )


def confidence_quantiles(predictions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of confidence per model, true class and outcome.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about n / ``accuracy``),
    merged map-side, so a huge group never has to be sorted.
    """
    return predictions.groupBy(
        "model", "true_label", (F.col("predicted_label") == F.col("true_label")).alias("correct")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("confidence", [0.5, 0.9], accuracy).alias("_q"),
    ).select("model", "true_label", "correct", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def calibration_report(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability of confidences per model: accuracy and mean confidence per confidence bin.

    Bin ``b`` holds confidences in ``[b/bins, (b+1)/bins)``, the last bin including 1.0. ``ece``
    (expected calibration error, repeated on each of a model's rows) is the share-weighted mean
    of ``|accuracy - mean_confidence|`` over the model's bins. Both aggregations are map-side.
    """
    binned = predictions.withColumn(
        "bin", F.least(F.floor(F.col("confidence") * bins), F.lit(bins - 1)).cast("int")
    )
    per_bin = binned.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_label") == F.col("true_label")).cast("double")).alias("accuracy"),
        F.avg("confidence").alias("mean_confidence"),
    )
    per_model = per_bin.groupBy("model").agg(
        (F.sum(F.col("n") * F.abs(F.col("accuracy") - F.col("mean_confidence"))) / F.sum("n")).alias("ece")
    )
    return per_bin.join(per_model, "model").select(
        "model",
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        "n",
        "accuracy",
        "mean_confidence",
        "ece",
    )
