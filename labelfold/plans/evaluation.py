"""Evaluation reports over the models' test predictions, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.operators import compare, curves, dataset, errors, intervals, metrics, scoring, uploads
from labelfold.plans import inputs
from labelfold.settings import materialize, run_folder, saved

BASE_MODEL = "quick-01"
NEW_MODEL = "advanced-02"


def clean_scorer_responses(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """One outcome per model and image, failed and malformed calls set aside with a reason.

    Outcomes that are not valid are also written to ``<output>/quarantine`` with their status
    and reason; the outcomes are computed once for both. A ``quarantine`` that exists is an error.
    """
    out = output or run_folder(spark, "clean_scorer_responses")
    clean = materialize(inputs.clean(spark, tables))
    clean.filter(F.col("status") != scoring.VALID).write.parquet(f"{out}/quarantine")
    return clean


def top_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted label and confidence of every valid score vector of a split item."""
    return inputs.predictions(spark, tables)


def scoring_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Test items attempted, scored, failed and invalid per model and class."""
    return scoring.scoring_coverage(scoring.call_statuses(inputs.responses(spark, tables)), inputs.split(spark, tables))


def plan_scoring_run(spark: SparkSession, tables: str) -> DataFrame:
    """Test items that each published version still has to score, with the reason."""
    statuses = scoring.call_statuses(inputs.responses(spark, tables))
    return scoring.missing_scores(statuses, inputs.split(spark, tables), inputs.versions(spark, tables))


def retry_latency_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per model and error, how long it took until a later call scored the same image."""
    return scoring.retry_latency(inputs.responses(spark, tables))


def failed_scoring_report(spark: SparkSession, tables: str) -> DataFrame:
    """Failed calls per model and error, and how many images a later call scored."""
    return scoring.failed_scoring_report(inputs.responses(spark, tables))


def stale_scoring_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring calls made before their model version finished training, per model."""
    return scoring.stale_scoring_calls(inputs.responses(spark, tables), inputs.versions(spark, tables))


def accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Test accuracy per model version."""
    return metrics.accuracy(inputs.test_predictions(spark, tables))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Dense confusion counts per model over the class list."""
    return metrics.confusion_matrix(inputs.test_predictions(spark, tables), inputs.classes(spark, tables))


def class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model."""
    return metrics.class_report(inputs.test_predictions(spark, tables), inputs.classes(spark, tables))


def report_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Micro, macro and weighted averages of the class report per model."""
    return metrics.report_averages(class_report(spark, tables))


def one_vs_rest(spark: SparkSession, tables: str) -> DataFrame:
    """Indicator and score per test prediction and class."""
    return curves.one_vs_rest(inputs.test_predictions(spark, tables), inputs.classes(spark, tables))


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Thinned one-vs-rest ROC points per model and class."""
    return curves.roc_curve(one_vs_rest(spark, tables))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact one-vs-rest AUC per model and class."""
    return curves.roc_auc(one_vs_rest(spark, tables))


def macro_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Mean class AUC per model, null if any class AUC is undefined."""
    return curves.macro_auc(roc_auc(spark, tables))


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Non-interpolated average precision per model and class."""
    return curves.average_precision(one_vs_rest(spark, tables))


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Histogram AUC per model and class, within 0.005 of the exact value."""
    return curves.approx_roc_auc(one_vs_rest(spark, tables))


def approx_confidence_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and p90 confidence per model, class and correctness."""
    return errors.confidence_quantiles(inputs.test_predictions(spark, tables))


def calibration_report(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy against mean confidence per confidence bin, and the calibration error, per model."""
    return errors.calibration_report(inputs.test_predictions(spark, tables))


def evaluation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Nested per-model summary: accuracy, macro AUC and per-class metrics."""
    preds = materialize(inputs.test_predictions(spark, tables))
    cls = materialize(inputs.classes(spark, tables))
    aucs = curves.roc_auc(curves.one_vs_rest(preds, cls))
    return metrics.evaluation_summary(
        metrics.accuracy(preds), metrics.class_report(preds, cls), aucs, curves.macro_auc(aucs)
    )


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Every model version with accuracy, macro F1 and macro AUC, ranked by accuracy."""
    preds = materialize(inputs.test_predictions(spark, tables))
    cls = materialize(inputs.classes(spark, tables))
    return metrics.model_leaderboard(
        inputs.versions(spark, tables),
        metrics.accuracy(preds),
        metrics.report_averages(metrics.class_report(preds, cls)),
        curves.macro_auc(curves.roc_auc(curves.one_vs_rest(preds, cls))),
    )


def validation_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and average precision at 0.5 on the models' scores of training items."""
    train = inputs.predictions(spark, tables).filter(F.col("split") == "train")
    return curves.validation_metrics(curves.one_vs_rest(train, inputs.classes(spark, tables)))


def tune_class_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Each class's best threshold on the models' scores of training items, measured on the test items."""
    preds = materialize(inputs.predictions(spark, tables).select("model", "item_id", "true_label", "scores", "split"))
    classes = materialize(inputs.classes(spark, tables))
    thresholds = materialize(curves.tune_thresholds(curves.one_vs_rest(preds.where("split = 'train'"), classes)))
    measured = curves.metrics_at_thresholds(curves.one_vs_rest(preds.where("split = 'test'"), classes), thresholds)
    return measured.select(
        "model", "label", "threshold", "f1_train", "precision", "recall", "f1", "f1_default", "support"
    )


def persistent_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Images that every model version which scored them got wrong, likely misfiled."""
    wrong = errors.persistent_errors(inputs.predictions(spark, tables))
    path = F.concat(F.lit(inputs.IMAGE_ROOT), "item_id")
    return wrong.select("item_id", "label", "split", path.alias("path"), "n_models", "agreed_label", "mean_confidence")


def compare_versions_on_common_items(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of model versions on the test items both predicted, with the odds that they differ by chance."""
    return compare.compare_on_common_items(inputs.versions(spark, tables), inputs.test_predictions(spark, tables))


def metric_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and F1 of every version, with what they could be on another test set of the same size."""
    return intervals.metric_intervals(inputs.test_predictions(spark, tables), inputs.classes(spark, tables))


def evaluate_on_unseen_images(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class metrics of each version on images that its project had not received for training.

    The upload log doesn't follow the split, so items of both splits take part, each judged by its bytes.
    """
    versions, classes = inputs.versions(spark, tables), materialize(inputs.classes(spark, tables))
    digests = saved(inputs.files(spark, tables).select("path", F.sha2("content", 256).alias("content_sha256")), "file-digests")
    seen = saved(uploads.seen_contents(inputs.uploads(spark, tables), versions, digests), "seen-contents")
    preds = inputs.predictions(spark, tables).join(versions.select("model"), "model", "left_semi").select(
        "model", F.concat(F.lit(inputs.IMAGE_ROOT), "item_id").alias("path"), "true_label", "predicted_label"
    )
    judged = saved(preds.join(digests, "path"), "judged-predictions")
    judged = saved(judged.join(seen.withColumn("seen", F.lit(True)), ["model", "content_sha256"], "left"), "seen-predictions")
    unseen = judged.where(F.col("seen").isNull())
    right = (F.col("true_label") == F.col("predicted_label")).cast("double")
    per_model = judged.groupBy("model").agg(
        F.avg(F.when(F.col("seen").isNull(), right)).alias("accuracy_unseen"), F.avg(F.when(F.col("seen"), right)).alias("accuracy_seen")
    )
    n_seen = judged.where("seen").groupBy("model", F.col("true_label").alias("label")).agg(F.count("*").alias("n_seen"))
    report = metrics.class_report(unseen, classes).select("model", "label", "precision", "recall", "f1", "support")
    grid = per_model.select("*", F.explode(dataset.class_array(classes)).alias("label"))
    rows = grid.join(report, ["model", "label"], "left").join(n_seen, ["model", "label"], "left")
    return rows.select(
        "model", "label", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("support", "n_seen")], "accuracy_unseen", "accuracy_seen",
    )


def misclassified(spark: SparkSession, tables: str) -> DataFrame:
    """Wrong test predictions per model."""
    preds = errors.misclassified(inputs.test_predictions(spark, tables))
    return preds.select("model", "item_id", "true_label", "predicted_label", "confidence")


def error_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions, errors and their ratio per model."""
    return errors.error_rate(inputs.test_predictions(spark, tables))


def top_confusions(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent error pairs per model."""
    return errors.top_confusions(inputs.test_predictions(spark, tables), inputs.catalog(spark, tables))


def class_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Errors per model and true class, ranked by count."""
    return errors.class_error_rates(inputs.test_predictions(spark, tables), inputs.catalog(spark, tables))


def compare_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class F1 of the base and new versions and the change."""
    return compare.compare_class_metrics(
        class_report(spark, tables), inputs.classes(spark, tables), BASE_MODEL, NEW_MODEL
    )


def compare_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of the base and new versions and the signed difference."""
    return compare.compare_accuracy(accuracy(spark, tables), BASE_MODEL, NEW_MODEL)


def compare_with_base_models(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class F1 change of each retrained version against its base version."""
    return compare.compare_with_base_models(inputs.versions(spark, tables), class_report(spark, tables))


def confusion_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per retrained version, how each directed error pair's count changed from its base version."""
    return compare.confusion_drift(inputs.versions(spark, tables), inputs.test_predictions(spark, tables))


def prediction_flips(spark: SparkSession, tables: str) -> DataFrame:
    """Test items fixed, broken or changed by the new version."""
    return compare.prediction_flips(inputs.test_predictions(spark, tables), BASE_MODEL, NEW_MODEL)
