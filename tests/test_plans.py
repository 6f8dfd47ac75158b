"""Physical plans: pruned scans, no Python in the metrics, no cross joins, bytes not shuffled."""

from __future__ import annotations

import re

from labelfold.plans import evaluation, preparation


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_reads_no_image_bytes(spark, tables):
    plan = plan_text(preparation.stratified_split(spark, tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("content" not in s for s in schemas)


def test_metrics_stay_in_the_jvm(spark, tables):
    for run in (evaluation.class_report, evaluation.roc_auc, evaluation.confusion_matrix, evaluation.top_confusions):
        plan = plan_text(run(spark, tables))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_duplicate_flags_shuffle_digests_not_bytes(spark, tables):
    text = formatted(preparation.flag_duplicates(spark, tables))
    inputs = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert inputs, "expected shuffles in the plan"
    assert all("content#" not in cols for cols in inputs)


def test_written_split_shuffles_no_bytes(spark, tables):
    from labelfold.operators import dataset
    from labelfold.plans import inputs as standard

    split = standard.split(spark, tables)
    chosen = standard.selected(spark, tables).select("item_id", "label", "length", "content")
    with_split = dataset.apply_split(chosen, dataset.split_thresholds(split), 42)
    text = formatted(with_split)
    inputs = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert all("content#" not in cols for cols in inputs)
