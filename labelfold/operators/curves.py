"""One-vs-rest ROC curves, AUC and average precision, exact and approximate.

The N x K one-vs-rest rows are aggregated straight away into positive and negative counts per
distinct score, so everything after that scales with the number of distinct scores, not rows.
Running counts over the scores use the balanced ordering helper, so a class with most of the
rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelfold.functions.columns import ratio_or_null, ratio_or_zero, score_or_zero
from labelfold.operators.dataset import class_array
from labelfold.operators.ordering import rank_within, running_totals
from labelfold.settings import shared_root

KEYS = ("model", "label")


def one_vs_rest(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """K rows per prediction: ``is_positive`` (true label is the class) and the class's score.

    The score is the map's value for exactly that tag, 0.0 when absent; tags outside the class
    list are ignored. Works for two classes as for many.
    """
    slim = predictions.select("model", "item_id", "true_label", "scores")
    expanded = slim.select("model", "item_id", "true_label", "scores", F.explode(class_array(classes)).alias("label"))
    return expanded.select(
        "model",
        "item_id",
        "label",
        (F.col("true_label") == F.col("label")).alias("is_positive"),
        score_or_zero(F.col("scores"), F.col("label")).alias("score"),
    )


def score_counts(ovr: DataFrame) -> DataFrame:
    """Positives and negatives per (model, label, distinct score)."""
    return ovr.groupBy("model", "label", "score").agg(
        F.count_if(F.col("is_positive")).alias("pos"),
        F.count_if(~F.col("is_positive")).alias("neg"),
    )


def cumulative_counts(ovr: DataFrame, keep_piece: str | None = None) -> DataFrame:
    """Per distinct score, descending: ``tp``, ``fp`` counted at score >= s, plus the next step."""
    counts = score_counts(ovr)
    run = running_totals(
        counts,
        list(KEYS),
        [F.col("score").desc()],
        sum_cols=("pos", "neg"),
        next_cols=("pos", "neg"),
        position_col="step",
        keep_piece=keep_piece,
    )
    return run.withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp"})


def roc_curve(ovr: DataFrame) -> DataFrame:
    """ROC points per (model, label): one per distinct score, collinear interior points dropped.

    An interior point is dropped when the second differences of both ``fp`` and ``tp`` are zero,
    that is when its own step equals the next step. The origin is added with a null threshold.
    """
    steps = cumulative_counts(ovr, keep_piece="_piece")
    interior = (F.col("step") > 1) & ~F.col("is_last")
    collinear = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    kept = steps.filter(~(interior & collinear)).select(*KEYS, "score", "tp", "fp", "_piece")
    numbered = rank_within(kept, list(KEYS), [F.col("score").desc()], rank_col="point", piece=F.col("_piece"))
    totals = steps.groupBy(*KEYS).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    origin = totals.select(*KEYS, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"))
    points = numbered.select(*KEYS, "point", F.col("score").alias("threshold"), "fp", "tp")
    curve = origin.unionByName(points).join(totals, list(KEYS))
    return curve.select(
        *KEYS,
        F.col("point").cast("int"),
        "threshold",
        F.col("fp").cast("long"),
        F.col("tp").cast("long"),
        ratio_or_null(F.col("fp"), F.col("n_neg")).alias("fpr"),
        ratio_or_null(F.col("tp"), F.col("n_pos")).alias("tpr"),
    )


def roc_auc(ovr: DataFrame) -> DataFrame:
    """Trapezoidal AUC per (model, label): the share of (positive, negative) pairs ranked right.

    At each distinct score ``s`` the ``neg(s)`` negatives beat the ``tp(s) - pos(s)`` positives
    above them and tie with ``pos(s)``, so ``auc = sum(neg * (tp - pos / 2)) / (P * N)``. Null
    when a class has no positives or no negatives.
    """
    steps = cumulative_counts(ovr)
    area = steps.groupBy(*KEYS).agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    return area.select(
        *KEYS,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.col("n_pos").cast("long"),
        F.col("n_neg").cast("long"),
    )


def macro_auc(aucs: DataFrame) -> DataFrame:
    """Mean class AUC per model; null when any class AUC is null (nulls are not skipped)."""
    return aucs.groupBy("model").agg(
        F.when(F.count("auc") == F.count(F.lit(1)), F.avg("auc")).alias("macro_auc"),
        F.count(F.lit(1)).alias("n_classes"),
    )


def average_precision(ovr: DataFrame) -> DataFrame:
    """Non-interpolated average precision: ``sum(pos(s) * tp(s) / (tp(s) + fp(s))) / P``.

    Tied scores form one step. Null for a class without positives.
    """
    steps = cumulative_counts(ovr)
    ap = steps.groupBy(*KEYS).agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_sum"),
        F.sum("pos").alias("_p"),
    )
    return ap.select(*KEYS, F.when(F.col("_p") > 0, F.col("_sum") / F.col("_p")).alias("average_precision"))


def approx_roc_auc(ovr: DataFrame, bins: int = 4096, max_error: float = 0.005) -> DataFrame:
    """Approximate AUC from a fixed-width score histogram, with an exact fallback.

    Scores are cut into ``bins`` equal bins (no sort, map-side aggregated). Pairs inside one bin
    are counted as ties, so the error is at most ``0.5 * sum(pos_b * neg_b) / (P * N)``; that
    bound is computed per class, and any class whose bound exceeds ``max_error`` is recomputed
    exactly (the exact pass runs only when such a class exists). The result always differs
    from the exact AUC by at most ``max_error``.
    """
    binned = ovr.withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    )
    hist = binned.groupBy(*KEYS, "_bin").agg(
        F.count_if(F.col("is_positive")).alias("_pos"),
        F.count_if(~F.col("is_positive")).alias("_neg"),
    )
    # Bins are few and fixed, so positives above each bin come from a window over bins per class.
    above = Window.partitionBy(*KEYS).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_pos_above", F.coalesce(F.sum("_pos").over(above), F.lit(0)))
    est = hist.groupBy(*KEYS).agg(
        F.sum(F.col("_neg") * (F.col("_pos_above") + F.col("_pos") / 2.0)).alias("_area"),
        F.sum(F.col("_pos") * F.col("_neg")).alias("_tied"),
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    est = est.select(
        *KEYS,
        F.when(defined, F.col("_area") / pairs).alias("auc_binned"),
        F.when(defined, 0.5 * F.col("_tied") / pairs).alias("error_bound"),
        F.col("n_pos").cast("long"),
        F.col("n_neg").cast("long"),
    )
    # One row per class: checkpoint it so the check below and the result share one histogram pass.
    shared_root(ovr.sparkSession)
    est = est.checkpoint(eager=True)
    loose = est.filter(F.col("error_bound") > max_error).select(*KEYS)
    if loose.isEmpty():
        return est.select(*KEYS, F.col("auc_binned").alias("auc_approx"), "n_pos", "n_neg")
    exact = roc_auc(ovr.join(loose, list(KEYS), "left_semi")).select(*KEYS, F.col("auc").alias("_exact"))
    return est.join(exact, list(KEYS), "left").select(
        *KEYS,
        F.coalesce(F.col("_exact"), F.col("auc_binned")).alias("auc_approx"),
        "n_pos",
        "n_neg",
    )


def tune_thresholds(ovr: DataFrame) -> DataFrame:
    """Per (model, label): the score from which on calling a row positive gives the highest F1, and that F1.

    Only scores that occur are tried, and of equally good ones the highest is taken. Each is measured from the
    running counts of the rows at or above it, so no score is tried row by row. Null for a class without positives.
    """
    steps = cumulative_counts(ovr)
    totals = steps.groupBy(*KEYS).agg(F.sum("pos").alias("_p"))
    f1 = ratio_or_zero(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("_p"))
    best = steps.join(totals, list(KEYS)).groupBy(*KEYS).agg(
        F.max(F.when(F.col("_p") > 0, F.struct(f1.alias("f1"), F.col("score").alias("threshold")))).alias("_best")
    )
    return best.select(*KEYS, F.col("_best.threshold"), F.col("_best.f1").alias("f1_train"))


def metrics_at_thresholds(ovr: DataFrame, thresholds: DataFrame, default: float = 0.5) -> DataFrame:
    """Precision, recall and F1 of ``ovr`` at each (model, label)'s own threshold, and F1 at a common one.

    One row for each row of ``thresholds``, whose columns are kept; ``support`` counts the positives.
    """
    # One row per model and class, so it is small next to the scores; its real size decides the join.
    keyed = ovr.join(thresholds.select(*KEYS, "threshold"), list(KEYS))
    positive, hit = F.col("is_positive"), F.col("score") >= F.col("threshold")
    usual = F.col("score") >= F.lit(float(default))
    counts = keyed.groupBy(*KEYS).agg(
        F.count_if(positive).alias("_p"),
        F.count_if(hit & positive).alias("_tp"),
        F.count_if(hit).alias("_hits"),
        F.count_if(usual & positive).alias("_usual_tp"),
        F.count_if(usual).alias("_usual_hits"),
    )
    p, tp, hits, usual_tp, usual_hits = (
        F.coalesce(c, F.lit(0)) for c in ("_p", "_tp", "_hits", "_usual_tp", "_usual_hits")
    )
    known = F.col("threshold").isNotNull()
    return thresholds.join(counts, list(KEYS), "left").select(
        *thresholds.columns,
        F.when(known, ratio_or_zero(tp, hits)).alias("precision"),
        F.when(known, ratio_or_zero(tp, p)).alias("recall"),
        F.when(known, ratio_or_zero(2 * tp, hits + p)).alias("f1"),
        ratio_or_zero(2 * usual_tp, usual_hits + p).alias("f1_default"),
        p.cast("long").alias("support"),
    )


def validation_metrics(ovr: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision and recall at ``score >= threshold`` and average precision, per model and class.

    Adds one pooled row per model with a null label: precision and recall from counts summed
    over the classes, average precision the mean of the class values (null if any is null).
    """
    flagged = ovr.withColumn("_hit", F.col("score") >= F.lit(float(threshold)))
    counts = flagged.groupBy(*KEYS).agg(
        F.count_if(F.col("_hit") & F.col("is_positive")).alias("_tp"),
        F.count_if(F.col("_hit") & ~F.col("is_positive")).alias("_fp"),
        F.count_if(~F.col("_hit") & F.col("is_positive")).alias("_fn"),
    )
    per_class = counts.join(average_precision(ovr), list(KEYS), "left")
    rows = per_class.select(
        *KEYS,
        ratio_or_zero(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        ratio_or_zero(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
        "average_precision",
    )
    pooled = per_class.groupBy("model").agg(
        F.sum("_tp").alias("_tp"),
        F.sum("_fp").alias("_fp"),
        F.sum("_fn").alias("_fn"),
        F.when(F.count("average_precision") == F.count(F.lit(1)), F.avg("average_precision")).alias("average_precision"),
    )
    overall = pooled.select(
        "model",
        F.lit(None).cast("string").alias("label"),
        ratio_or_zero(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        ratio_or_zero(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
        "average_precision",
    )
    return rows.unionByName(overall)

