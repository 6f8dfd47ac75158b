"""Each report equals its equivalent SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from labelfold.plans import evaluation, preparation, training
from labelfold.plans import sql_equivalents as ref
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "scan_labeled_files": (preparation.scan_labeled_files, ref.SCAN_LABELED_FILES_SQL),
    "select_classes": (preparation.select_classes, ref.SELECT_CLASSES_SQL),
    "missing_classes": (preparation.missing_classes, ref.MISSING_CLASSES_SQL),
    "class_index": (preparation.class_index, ref.CLASS_INDEX_SQL),
    "seeded_shuffle": (preparation.seeded_shuffle, ref.SEEDED_SHUFFLE_SQL),
    "stratified_split": (preparation.stratified_split, ref.STRATIFIED_SPLIT_SQL),
    "split_summary": (preparation.split_summary, ref.SPLIT_SUMMARY_SQL),
    "assign_batches": (preparation.assign_batches, ref.ASSIGN_BATCHES_SQL),
    "flag_duplicates": (preparation.flag_duplicates, ref.FLAG_DUPLICATES_SQL),
    "duplicate_content_groups": (preparation.duplicate_content_groups, ref.DUPLICATE_CONTENT_GROUPS_SQL),
    "cross_split_leakage": (preparation.cross_split_leakage, ref.CROSS_SPLIT_LEAKAGE_SQL),
    "upload_status_summary": (preparation.upload_status_summary, ref.UPLOAD_STATUS_SUMMARY_SQL),
    "upload_batch_report": (preparation.upload_batch_report, ref.UPLOAD_BATCH_REPORT_SQL),
    "upload_reconciliation": (preparation.upload_reconciliation, ref.UPLOAD_RECONCILIATION_SQL),
    "scoring_coverage": (evaluation.scoring_coverage, ref.SCORING_COVERAGE_SQL),
    "failed_scoring_report": (evaluation.failed_scoring_report, ref.FAILED_SCORING_REPORT_SQL),
    "accuracy": (evaluation.accuracy, ref.ACCURACY_SQL),
    "misclassified": (evaluation.misclassified, ref.MISCLASSIFIED_SQL),
    "error_rate": (evaluation.error_rate, ref.ERROR_RATE_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, ref.CONFUSION_MATRIX_SQL),
    "class_report": (evaluation.class_report, ref.CLASS_REPORT_SQL),
    "report_averages": (evaluation.report_averages, ref.REPORT_AVERAGES_SQL),
    "top_confusions": (evaluation.top_confusions, ref.TOP_CONFUSIONS_SQL),
    "class_error_rates": (evaluation.class_error_rates, ref.CLASS_ERROR_RATES_SQL),
    "compare_class_metrics": (evaluation.compare_class_metrics, ref.COMPARE_CLASS_METRICS_SQL),
    "compare_accuracy": (evaluation.compare_accuracy, ref.COMPARE_ACCURACY_SQL),
    "compare_with_base_models": (evaluation.compare_with_base_models, ref.COMPARE_WITH_BASE_MODELS_SQL),
    "prediction_flips": (evaluation.prediction_flips, ref.PREDICTION_FLIPS_SQL),
    "one_vs_rest": (evaluation.one_vs_rest, ref.ONE_VS_REST_SQL),
    "roc_auc": (evaluation.roc_auc, ref.ROC_AUC_SQL),
    "macro_auc": (evaluation.macro_auc, ref.MACRO_AUC_SQL),
    "average_precision": (evaluation.average_precision, ref.AVERAGE_PRECISION_SQL),
    "roc_curve": (evaluation.roc_curve, ref.ROC_CURVE_SQL),
    "scan_rejects": (preparation.scan_rejects, ref.SCAN_REJECTS_SQL),
    "upload_training_set": (preparation.upload_training_set, ref.UPLOAD_TRAINING_SET_SQL),
    "ingest_summary": (preparation.ingest_summary, ref.INGEST_SUMMARY_SQL),
    "prepare_dataset": (preparation.prepare_dataset, ref.PREPARE_DATASET_SQL),
    "model_leaderboard": (evaluation.model_leaderboard, ref.MODEL_LEADERBOARD_SQL),
    "validation_metrics": (evaluation.validation_metrics, ref.VALIDATION_METRICS_SQL),
    "language_classifier_report": (training.language_classifier_report, ref.LANGUAGE_CLASSIFIER_REPORT_SQL),
    "language_confusions": (training.language_confusions, ref.LANGUAGE_CONFUSIONS_SQL),
    "stale_scoring_calls": (evaluation.stale_scoring_calls, ref.STALE_SCORING_CALLS_SQL),
    "leakage_effect": (preparation.leakage_effect, ref.LEAKAGE_EFFECT_SQL),
    "split_drift": (preparation.split_drift, ref.SPLIT_DRIFT_SQL),
    "calibration_report": (evaluation.calibration_report, ref.CALIBRATION_REPORT_SQL),
    "confusion_drift": (evaluation.confusion_drift, ref.CONFUSION_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, tables, name):
    run, sql = CASES[name]
    got = run(spark, tables).collect()
    assert_same_rows(got, duckdb_rows(tables, sql), name)
