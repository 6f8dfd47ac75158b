"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from labelfold.plans import evaluation, inputs, preparation
from labelfold.plans.sql_equivalents import ITEMS_CTE
from tests.compare import duckdb_rows


def test_approx_auc_within_bound(spark, tables):
    approx = evaluation.approx_roc_auc(spark, tables)
    exact = evaluation.roc_auc(spark, tables)
    rows = approx.join(exact, ["model", "label"]).collect()
    assert rows
    for r in rows:
        assert (r["auc"] is None) == (r["auc_approx"] is None)
        if r["auc"] is not None:
            assert abs(r["auc"] - r["auc_approx"]) <= 0.005


def test_approx_distinct_within_five_percent(spark, tables):
    got = {r["label"]: r for r in preparation.approx_distinct_contents(spark, tables).collect()}
    sql = "WITH " + ITEMS_CTE.strip() + " SELECT label, count(*), count(DISTINCT content) FROM items GROUP BY label"
    for label, n, distinct in duckdb_rows(tables, sql):
        assert got[label]["n_items"] == n
        assert abs(got[label]["approx_distinct"] - distinct) <= 0.05 * distinct
        assert got[label]["approx_distinct"] <= 1.05 * n


def test_confidence_quantiles_rank_tolerance(spark, tables):
    got = evaluation.approx_confidence_quantiles(spark, tables).collect()
    preds = inputs.test_predictions(spark, tables).select(
        "model", "true_label", (F.col("predicted_label") == F.col("true_label")).alias("correct"), "confidence"
    )
    groups = preds.groupBy("model", "true_label", "correct").agg(F.sort_array(F.collect_list("confidence")).alias("v"))
    values = {(r["model"], r["true_label"], r["correct"]): r["v"] for r in groups.collect()}
    for r in got:
        v = values[(r["model"], r["true_label"], r["correct"])]
        assert r["n"] == len(v)
        for q, got_value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got_value]
            assert any(abs(k - target) <= 0.01 * len(v) for k in ranks)
