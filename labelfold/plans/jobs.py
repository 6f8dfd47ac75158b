"""Whole evaluation jobs and the written summaries they produce.

Each job writes below ``output``, by default a fresh folder. Nothing is overwritten: a second run into the same
folder stops with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.operators import compare, curves, errors, metrics, scoring
from labelfold.plans import inputs
from labelfold.plans.evaluation import BASE_MODEL, NEW_MODEL, evaluation_summary
from labelfold.settings import run_folder
from labelfold.sources import predictions_csv, summary_json


def class_labels(classes: DataFrame) -> list[str]:
    """The class list as Python strings, in class order: K values of metadata, never data rows."""
    return [r["label"] for r in classes.orderBy("label_idx").select("label").collect()]


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write once and read back, so later outputs reuse the rows and lineage is cut."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_summary_json(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write each model's evaluation summary as JSON and return the files read back."""
    out = output or run_folder(spark, "write_summary_json")
    summary_json.write_summary_json(evaluation_summary(spark, tables), f"{out}/summaries")
    return summary_json.read_summary_json(spark, f"{out}/summaries")


def evaluate_model_versions(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole evaluation job over every model version on the test split.

    Writes under ``output``: ``coverage`` (attempted, scored, failed), the test predictions,
    wide prediction CSVs per model, the dense confusion matrix, ROC points and one JSON summary
    per model. Returns per model and class: precision, recall, F1, support, AUC, and the
    model's accuracy and macro AUC.
    """
    out = output or run_folder(spark, "evaluate_model_versions")
    clean = _materialise(inputs.clean(spark, tables), f"{out}/clean")
    split = _materialise(inputs.split(spark, tables), f"{out}/split")
    classes = _materialise(inputs.classes(spark, tables), f"{out}/classes")
    scoring.scoring_coverage(clean, split).write.parquet(f"{out}/coverage")
    preds = _materialise(scoring.test_predictions(scoring.top_prediction(clean, split)), f"{out}/test_predictions")

    predictions_csv.write_predictions_csv(preds, class_labels(classes), f"{out}/predictions_csv")
    metrics.confusion_matrix(preds, classes).write.parquet(f"{out}/confusion_matrix")
    ovr = curves.one_vs_rest(preds, classes)
    curves.roc_curve(ovr).write.parquet(f"{out}/roc_curve")
    aucs = _materialise(curves.roc_auc(ovr), f"{out}/roc_auc")
    report = _materialise(metrics.class_report(preds, classes), f"{out}/class_report")
    acc = metrics.accuracy(preds)
    macro = curves.macro_auc(aucs)
    summary = metrics.evaluation_summary(acc, report, aucs, macro)
    summary_json.write_summary_json(summary, f"{out}/summaries")

    per_class = report.join(aucs.select("model", "label", "auc"), ["model", "label"], "left")
    return per_class.join(acc.select("model", "accuracy"), "model").join(
        macro.select("model", "macro_auc"), "model"
    ).select("model", "label", "precision", "recall", "f1", "support", "auc", "accuracy", "macro_auc")


def improve_and_compare(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole improvement job: error analysis of the base version, comparison with the new one.

    Writes the base version's ``error_rate``, ``top_confusions`` and ``class_error_rates`` and
    the new version's JSON summary (accuracy and per-class precision, recall, F1, without AUC
    or support). Returns the per-class F1 comparison with the accuracies on every row.
    """
    out = output or run_folder(spark, "improve_and_compare")
    preds = _materialise(inputs.test_predictions(spark, tables), f"{out}/test_predictions")
    classes = _materialise(inputs.classes(spark, tables), f"{out}/classes")
    cat = inputs.catalog(spark, tables)
    base = preds.filter(F.col("model") == BASE_MODEL)
    errors.error_rate(base).write.parquet(f"{out}/base_error_rate")
    errors.top_confusions(base, cat).write.parquet(f"{out}/base_top_confusions")
    errors.class_error_rates(base, cat).write.parquet(f"{out}/base_class_error_rates")

    report = _materialise(metrics.class_report(preds, classes), f"{out}/class_report")
    acc = metrics.accuracy(preds)
    new_summary = (
        report.filter(F.col("model") == NEW_MODEL)
        .groupBy("model")
        .agg(F.map_from_entries(F.collect_list(F.struct("label", F.struct("precision", "recall", "f1")))).alias("per_class"))
        .join(acc.select("model", "accuracy"), "model")
        .select("model", "accuracy", "per_class")
    )
    new_summary.write.option("ignoreNullFields", False).json(f"{out}/new_summary")

    per_class = compare.compare_class_metrics(report, classes, BASE_MODEL, NEW_MODEL)
    overall = compare.compare_accuracy(acc, BASE_MODEL, NEW_MODEL).select(
        "accuracy_base", "accuracy_new", F.col("delta").alias("accuracy_delta")
    )
    return per_class.withColumns({c: overall.select(c).scalar() for c in overall.columns})

