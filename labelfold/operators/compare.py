"""Comparisons between model versions: per-class F1, accuracy, item-level flips."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.functions import sign_test as _sign_test_module
from labelfold.functions.columns import ratio_or_null
from labelfold.functions.sign_test import sign_test

# Ship the test's code with the task, so that executors need not have the package.
cloudpickle.register_pickle_by_value(_sign_test_module)


def _side(report: DataFrame, model: str, suffix: str) -> DataFrame:
    return report.filter(F.col("model") == model).select(
        "label", F.col("f1").alias(f"f1_{suffix}"), F.col("support").alias(f"support_{suffix}")
    )


def compare_class_metrics(report: DataFrame, classes: DataFrame, base: str, new: str) -> DataFrame:
    """Per-class F1 of two versions and ``new - base``; a class on one side only has a null delta."""
    joined = _side(report, base, "base").join(_side(report, new, "new"), "label", "full")
    return joined.join(classes.select("label", "label_idx"), "label", "left").select(
        "label",
        "label_idx",
        "f1_base",
        "f1_new",
        (F.col("f1_new") - F.col("f1_base")).alias("delta"),
        "support_base",
        "support_new",
    )


def compare_accuracy(acc: DataFrame, base: str, new: str) -> DataFrame:
    """One row: both accuracies, the signed difference and both prediction counts.

    A conditional aggregate over the per-model accuracy rows, so it returns one row even when
    a version has no predictions.
    """
    is_base, is_new = F.col("model") == base, F.col("model") == new
    one = acc.agg(
        F.max(F.when(is_base, F.col("accuracy"))).alias("accuracy_base"),
        F.max(F.when(is_new, F.col("accuracy"))).alias("accuracy_new"),
        F.max(F.when(is_base, F.col("n"))).alias("_n_base"),
        F.max(F.when(is_new, F.col("n"))).alias("_n_new"),
    )
    return one.select(
        F.lit(base).alias("base"),
        F.lit(new).alias("new"),
        "accuracy_base",
        "accuracy_new",
        (F.col("accuracy_new") - F.col("accuracy_base")).alias("delta"),
        F.coalesce(F.col("_n_base"), F.lit(0)).cast("long").alias("n_base"),
        F.coalesce(F.col("_n_new"), F.lit(0)).cast("long").alias("n_new"),
    )


def compare_with_base_models(versions: DataFrame, report: DataFrame) -> DataFrame:
    """Per-class F1 change of every retrained version against the version it came from."""
    pairs = versions.filter(F.col("base_model").isNotNull()).select("model", "base_model")
    new_side = pairs.join(report.select("model", "label", F.col("f1").alias("f1_new"),
                                        F.col("support").alias("support_new")), "model")
    base_side = pairs.join(
        report.select(F.col("model").alias("base_model"), "label", F.col("f1").alias("f1_base"),
                      F.col("support").alias("support_base")),
        "base_model",
    )
    joined = new_side.join(base_side, ["model", "base_model", "label"], "full")
    return joined.select(
        "model",
        "base_model",
        "label",
        "f1_base",
        "f1_new",
        (F.col("f1_new") - F.col("f1_base")).alias("delta"),
        "support_base",
        "support_new",
    )


def prediction_flips(predictions: DataFrame, base: str, new: str) -> DataFrame:
    """Items predicted by both versions whose predicted labels differ: fixed, broken or changed."""
    b = predictions.filter(F.col("model") == base).select(
        "item_id", "true_label", F.col("predicted_label").alias("predicted_base"),
        F.col("confidence").alias("confidence_base"))
    n = predictions.filter(F.col("model") == new).select(
        "item_id", F.col("predicted_label").alias("predicted_new"), F.col("confidence").alias("confidence_new"))
    joined = b.join(n, "item_id").filter(F.col("predicted_base") != F.col("predicted_new"))
    base_right = F.col("predicted_base") == F.col("true_label")
    new_right = F.col("predicted_new") == F.col("true_label")
    kind = F.when(~base_right & new_right, "fixed").when(base_right & ~new_right, "broken").otherwise("changed")
    return joined.select(
        "item_id", "true_label", "predicted_base", "predicted_new", "confidence_base", "confidence_new",
        kind.alias("kind"),
    )


def confusion_drift(versions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per retrained version and directed error pair: errors of its base, of itself, and the change.

    Pairs come from both sides (full outer match), so confusions the retraining fixed and ones
    it introduced both appear; a missing side counts 0. Error pairs are aggregated per model
    first (at most K x K' rows each), so only small tables are joined.
    """
    errors = predictions.filter(F.col("predicted_label") != F.col("true_label"))
    pairs = errors.groupBy("model", "true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    links = versions.filter(F.col("base_model").isNotNull()).select("model", "base_model")
    new_side = links.join(pairs.withColumnRenamed("n", "n_new"), "model")
    base_side = links.join(
        pairs.withColumnRenamed("model", "base_model").withColumnRenamed("n", "n_base"), "base_model"
    )
    joined = new_side.join(base_side, ["model", "base_model", "true_label", "predicted_label"], "full")
    n_base = F.coalesce(F.col("n_base"), F.lit(0)).cast("long")
    n_new = F.coalesce(F.col("n_new"), F.lit(0)).cast("long")
    return joined.select(
        "model", "base_model", "true_label", "predicted_label",
        n_base.alias("n_base"), n_new.alias("n_new"), (n_new - n_base).alias("delta"),
    )


def compare_on_common_items(versions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every pair of ``versions`` (``model``, ``trained_at``) on the items that both predicted.

    ``base`` is the one trained first. Items are counted by which version is right, and ``p_value`` tells
    whether the difference could be chance (two-sided sign test over the items that only one gets right).

    Each item is reduced to which models got it right. Equal patterns are counted first, and only these
    few are compared pair by pair.
    """
    ordered = F.array_sort(F.collect_list(F.struct("trained_at", "model")))
    models = versions.agg(F.transform(ordered, lambda v: v["model"]).alias("models"))
    pairs = F.flatten(F.transform("models", lambda base, at: F.transform(
        F.slice("models", at + 2, F.size("models")),
        lambda new, further: F.struct(base.alias("base"), new.alias("new"), at.alias("base_at"), (at + 1 + further).alias("new_at")),
    )))
    pairs = models.select(pairs.alias("pairs"))
    right = F.map_from_entries(F.collect_list(F.struct("model", F.col("predicted_label") == F.col("true_label"))))
    patterns = (
        predictions.groupBy("item_id").agg(right.alias("_right")).withColumn("_models", models.scalar())
        .select(F.transform("_models", lambda m: F.try_element_at("_right", m)).alias("_right"))
        .groupBy("_right").agg(F.count(F.lit(1)).alias("n"))
    )
    each = patterns.select("_right", "n", F.explode(pairs.scalar()).alias("p")).select(
        "p.base", "p.new", "n", F.get("_right", F.col("p.base_at")).alias("b"), F.get("_right", F.col("p.new_at")).alias("w")
    )

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    b, w = F.col("b"), F.col("w")
    counts = each.groupBy("base", "new").agg(
        total(b & w).alias("n_both_right"), total(b & ~w).alias("n_base_only"),
        total(~b & w).alias("n_new_only"), total(~b & ~w).alias("n_both_wrong"),
    )
    names = ["n_both_right", "n_base_only", "n_new_only", "n_both_wrong"]
    all_pairs = pairs.select(F.inline("pairs")).select("base", "new").join(counts, ["base", "new"], "left")
    filled = all_pairs.select("base", "new", *[F.coalesce(name, F.lit(0)).alias(name) for name in names])
    both, base_only, new_only, wrong = (F.col(name) for name in names)
    n_common = both + base_only + new_only + wrong
    base_share, new_share = ratio_or_null(both + base_only, n_common), ratio_or_null(both + new_only, n_common)
    return filled.select(
        "base", "new", n_common.alias("n_common"), *names, base_share.alias("accuracy_base"),
        new_share.alias("accuracy_new"), (new_share - base_share).alias("delta"),
        F.udf(lambda wins, losses: sign_test(wins, losses), "double")(new_only, base_only).alias("p_value"),
    )
