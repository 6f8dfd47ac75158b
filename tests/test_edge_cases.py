"""Odd inputs: nulls, repeated rows and keys, invalid score vectors, reject reasons."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from labelfold.operators.scoring import INVALID_REASONS, clean_scorer_responses
from labelfold.plans import evaluation, inputs, preparation, training
from labelfold.plans import sql_equivalents as ref
from labelfold.sources.files import REJECT_REASONS, filter_extensions, scan_labeled_files, scan_rejects
from tests.compare import assert_same_rows, duckdb_rows

ROOT = "file:/mnt/poses/raw/"


def test_scan_rules(spark):
    # Made-up listing covering each reject reason and labels with spaces, accents and dots.
    files = [
        (ROOT + "a b/x.JPG", 3), (ROOT + "a b/notes.txt", 3), (ROOT + "a b/sub/z.jpg", 3),
        (ROOT + "root.jpg", 3), (ROOT + "ñu/_u.jpg", 3), (ROOT + "ñu/.h.jpg", 3), (ROOT + "ñu/e.png", 0),
        (ROOT + "v.st ii/x.JPG", 3), (ROOT + "A B/x.jpeg", 3),
    ]
    df = spark.createDataFrame(files, "path string, length bigint").withColumns(
        {"modification_time": F.current_timestamp(), "content": F.lit(b"x")}
    )
    items = {r["item_id"] for r in scan_labeled_files(df, ROOT).collect()}
    assert items == {"a b/x.JPG", "v.st ii/x.JPG", "A B/x.jpeg"}
    reasons = {r["path"][len(ROOT):]: (r["reason"], r["label"]) for r in scan_rejects(df, ROOT).collect()}
    assert {reason for reason, _ in reasons.values()} == set(REJECT_REASONS)
    names = df.withColumn("name", F.substring_index("path", "/", -1))
    kept = {r["name"] for r in filter_extensions(names).collect()}
    assert kept == {"x.JPG", "z.jpg", "root.jpg", "_u.jpg", ".h.jpg", "e.png", "x.jpeg"}
    assert reasons == {
        "a b/notes.txt": ("wrong_extension", "a b"),
        "a b/sub/z.jpg": ("nested", "a b"),
        "root.jpg": ("root_file", None),
        "ñu/_u.jpg": ("hidden_name", "ñu"),
        "ñu/.h.jpg": ("hidden_name", "ñu"),
        "ñu/e.png": ("empty", "ñu"),
    }


def test_invalid_and_failed_calls(spark):
    schema = (
        "response_id long, model string, path string, requested_at timestamp, "
        "predictions array<struct<tag_name:string,probability:double>>, error string"
    )
    def t(h):
        return datetime.datetime(2026, 1, 1, h)

    # Made-up scoring calls: a retry that recovers, a NaN score, a repeated tag, an empty list.
    rows = [
        (1, "m", ROOT + "a/1.jpg", t(1), None, "Timeout"),
        (2, "m", ROOT + "a/1.jpg", t(2), [("a", 0.9), ("b", 0.1)], None),
        (2, "m", ROOT + "a/1.jpg", t(2), [("a", 0.9), ("b", 0.1)], None),
        (3, "m", ROOT + "a/2.jpg", t(1), [("a", float("nan"))], None),
        (4, "m", ROOT + "a/3.jpg", t(1), [("a", 0.5), ("a", 0.5)], None),
        (5, "m", ROOT + "a/4.jpg", t(1), [], None),
        (6, "m", ROOT + "a/5.jpg", t(1), None, "429 Too Many Requests"),
        (7, "m", ROOT + "a/1.jpg", t(0), [("b", 1.0)], None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r["item_id"]: r for r in clean_scorer_responses(df, ROOT).collect()}
    assert got["a/1.jpg"]["status"] == "valid" and got["a/1.jpg"]["response_id"] == 2
    assert got["a/1.jpg"]["attempts"] == 3
    assert (got["a/2.jpg"]["status"], got["a/2.jpg"]["error"]) == ("invalid", "bad_probability")
    assert (got["a/3.jpg"]["status"], got["a/3.jpg"]["error"]) == ("invalid", "repeated_tag")
    assert (got["a/4.jpg"]["status"], got["a/4.jpg"]["error"]) == ("invalid", "empty")
    assert {r["error"] for r in got.values() if r["status"] == "invalid"} == set(INVALID_REASONS)
    assert (got["a/5.jpg"]["status"], got["a/5.jpg"]["error"]) == ("failed", "429 Too Many Requests")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (preparation.scan_labeled_files, ref.SCAN_LABELED_FILES_SQL), (preparation.stratified_split, ref.STRATIFIED_SPLIT_SQL),
        (preparation.split_summary, ref.SPLIT_SUMMARY_SQL), (preparation.flag_duplicates, ref.FLAG_DUPLICATES_SQL),
        (preparation.upload_status_summary, ref.UPLOAD_STATUS_SUMMARY_SQL),
        (preparation.upload_batch_report, ref.UPLOAD_BATCH_REPORT_SQL), (evaluation.class_report, ref.CLASS_REPORT_SQL),
        (evaluation.roc_curve, ref.ROC_CURVE_SQL), (evaluation.model_leaderboard, ref.MODEL_LEADERBOARD_SQL),
        (training.language_classifier_report, ref.LANGUAGE_CLASSIFIER_REPORT_SQL),
    ],
    ids=lambda f: getattr(f, "__name__", ""),
)
def test_odd_tables_give_what_sql_gives(spark, odd, run, sql):
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(run(spark, odd).collect(), duckdb_rows(odd, sql), run.__name__)


def test_odd_scoring_calls_give_one_outcome_each(spark, odd):
    rows = evaluation.clean_scorer_responses(spark, odd).collect()
    calls = inputs.responses(spark, odd).select("model", "path").distinct().count()
    assert len({(r["model"], r["path"]) for r in rows}) == len(rows) == calls
    assert all((r["scores"] is not None) == (r["status"] == "valid") == (r["error"] is None) for r in rows)
