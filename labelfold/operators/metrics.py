"""Classification metrics from prediction rows.

Every metric starts from the sparse pair counts ``(model, true_label, predicted_label, n)``, a
map-side aggregate whose size is bounded by models x K x K' whatever the number of rows. The
class list enters as a scalar-subquery array, so dense grids come from ``explode`` rather than
from cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelfold.functions.columns import ratio_or_null, ratio_or_zero
from labelfold.operators.dataset import class_array


def accuracy(predictions: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Rows, correct rows and their share, per group (exact string equality of labels)."""
    return predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_label") == F.col("true_label")).alias("n_correct"),
    ).withColumn("accuracy", ratio_or_null(F.col("n_correct"), F.col("n")))


def pair_counts(predictions: DataFrame) -> DataFrame:
    """Sparse confusion counts per model: ``(model, true_label, predicted_label, n)``."""
    return predictions.groupBy("model", "true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Dense K x K counts per model over the class list, zero cells included.

    The grid is expanded from the class array for every model and joined with the pair counts, so
    each cell costs one lookup. Predictions whose predicted label is outside the class list fall in
    no cell.
    """
    pairs = pair_counts(predictions)
    arr = class_array(classes)
    grid = pairs.select("model").distinct().select("model", F.posexplode(arr).alias("true_idx", "true_label"))
    grid = grid.select("*", F.posexplode(arr).alias("predicted_idx", "predicted_label"))
    counts = pairs.withColumnsRenamed({"model": "_model", "true_label": "_true", "predicted_label": "_predicted"})
    cell = (
        F.col("model").eqNullSafe(F.col("_model"))
        & (F.col("true_label") == F.col("_true"))
        & (F.col("predicted_label") == F.col("_predicted"))
    )
    return grid.join(counts, cell, "left").select(
        "model",
        "true_label",
        "predicted_label",
        F.col("true_idx").cast("int"),
        F.col("predicted_idx").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def confusion_matrix_wide(matrix: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Wide view of a dense matrix: one row per (model, true label), one column per predicted label.

    ``labels`` is the class list in class order (small metadata); passing the pivot values
    avoids a pass to discover them.
    """
    return (
        matrix.groupBy("model", "true_idx", "true_label")
        .pivot("predicted_label", list(labels))
        .agg(F.sum("n"))
        .orderBy("model", "true_idx")
    )


def class_report(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per model and class of the list: precision, recall, F1, support, tp, fp, fn.

    Built from the unfiltered pair counts, so a prediction outside the class list still counts
    as a miss of its true class. Each pair adds its count to its true label's row sum and its
    predicted label's column sum; the per-label sums are gathered into one map per model and
    read for every class of the list. Undefined ratios are 0.0.
    """
    pairs = pair_counts(predictions)
    roles = F.array(
        F.struct(
            F.col("true_label").alias("label"),
            F.col("n").alias("row"),
            F.lit(0).cast("long").alias("col"),
            F.when(F.col("true_label") == F.col("predicted_label"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("diag"),
        ),
        F.struct(
            F.col("predicted_label").alias("label"),
            F.lit(0).cast("long").alias("row"),
            F.col("n").alias("col"),
            F.lit(0).cast("long").alias("diag"),
        ),
    )
    per_label = pairs.select("model", F.explode(roles).alias("e")).groupBy("model", F.col("e.label").alias("label")).agg(
        F.sum("e.row").alias("row"), F.sum("e.col").alias("col"), F.sum("e.diag").alias("diag")
    )
    per_model = per_label.groupBy("model").agg(
        F.map_from_entries(F.collect_list(F.struct("label", F.struct("row", "col", "diag")))).alias("_sums")
    )
    grid = per_model.select("model", "_sums", F.explode(class_array(classes)).alias("label"))
    sums = F.try_element_at(F.col("_sums"), F.col("label"))
    tp = F.coalesce(sums["diag"], F.lit(0)).cast("long")
    fn = (F.coalesce(sums["row"], F.lit(0)) - tp).cast("long")
    fp = (F.coalesce(sums["col"], F.lit(0)) - tp).cast("long")
    out = grid.select("model", "label", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    return out.select(
        "model",
        "label",
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        (F.col("tp") + F.col("fn")).alias("support"),
        "tp",
        "fp",
        "fn",
    )


def report_averages(report: DataFrame) -> DataFrame:
    """Micro, macro and support-weighted averages of a class report, three rows per model."""
    sums = report.groupBy("model").agg(
        F.sum("tp").alias("tp"),
        F.sum("fp").alias("fp"),
        F.sum("fn").alias("fn"),
        F.sum("support").alias("support"),
        F.avg("precision").alias("m_precision"),
        F.avg("recall").alias("m_recall"),
        F.avg("f1").alias("m_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("w_precision"),
        F.sum(F.col("recall") * F.col("support")).alias("w_recall"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f1"),
    )
    micro = sums.select(
        "model",
        F.lit("micro").alias("average"),
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
        F.col("support").cast("long").alias("support"),
    )
    macro = sums.select(
        "model",
        F.lit("macro").alias("average"),
        F.col("m_precision").alias("precision"),
        F.col("m_recall").alias("recall"),
        F.col("m_f1").alias("f1"),
        F.col("support").cast("long").alias("support"),
    )
    weighted = sums.select(
        "model",
        F.lit("weighted").alias("average"),
        ratio_or_null(F.col("w_precision"), F.col("support")).alias("precision"),
        ratio_or_null(F.col("w_recall"), F.col("support")).alias("recall"),
        ratio_or_null(F.col("w_f1"), F.col("support")).alias("f1"),
        F.col("support").cast("long").alias("support"),
    )
    return micro.unionByName(macro).unionByName(weighted)


def evaluation_summary(acc: DataFrame, report: DataFrame, aucs: DataFrame, macro: DataFrame) -> DataFrame:
    """One nested row per model: accuracy, macro AUC and a per-class map of metrics.

    The map is built from the K class rows of each model, so it is bounded by the class list.
    """
    per_class = report.join(aucs.select("model", "label", "auc"), ["model", "label"], "left")
    nested = per_class.groupBy("model").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("label"),
                    F.struct(
                        F.col("precision").cast("double").alias("precision"),
                        F.col("recall").cast("double").alias("recall"),
                        F.col("f1").cast("double").alias("f1"),
                        F.col("auc").cast("double").alias("auc"),
                        F.col("support").cast("long").alias("support"),
                    ),
                )
            )
        ).alias("per_class")
    )
    return (
        acc.select("model", "accuracy")
        .join(macro.select("model", "macro_auc"), "model", "left")
        .join(nested, "model", "left")
        .select("model", "accuracy", "macro_auc", "per_class")
    )


def model_leaderboard(
    versions: DataFrame, acc: DataFrame, averages: DataFrame, macro: DataFrame
) -> DataFrame:
    """One row per model version with accuracy, macro F1 and macro AUC, ranked by accuracy.

    The ranking window runs over the handful of version rows.
    """
    macro_f1 = averages.filter(F.col("average") == "macro").select("model", F.col("f1").alias("macro_f1"))
    joined = (
        versions.select("model", "training_type")
        .join(acc.select("model", "n", "accuracy"), "model", "left")
        .join(macro_f1, "model", "left")
        .join(macro.select("model", "macro_auc"), "model", "left")
    )
    has = F.col("accuracy").isNotNull()
    order = Window.partitionBy(has).orderBy(F.col("accuracy").desc(), F.col("model"))
    return joined.select(
        "model",
        "training_type",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "accuracy",
        F.when(has, F.col("macro_f1")).alias("macro_f1"),
        F.when(has, F.col("macro_auc")).alias("macro_auc"),
        F.when(has, F.row_number().over(order)).cast("int").alias("rank"),
    )
