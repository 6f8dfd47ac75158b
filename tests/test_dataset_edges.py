"""Split edge cases: no items at all, and thresholds that reach image bytes without a shuffle."""

from __future__ import annotations

import re

from labelfold.operators import dataset


def test_empty_split_has_a_total_row(spark):
    split = spark.createDataFrame([], "item_id string, label string, split string")
    catalog = spark.createDataFrame([("a", "A")], "label string, display_name string")
    rows = dataset.split_summary(split, catalog).collect()
    assert [(r.is_total, r.n_total, r.n_train, r.n_test, r.n_classes) for r in rows] == [(True, 0, 0, 0, 0)]


def test_bytes_stay_put_however_large_the_table_looks(spark):
    items = spark.range(100).selectExpr("cast(id as string) item_id", "cast(id % 3 as string) label", "cast('x' as binary) content")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = dataset.stratified_split(items.select("item_id", "label"))
        result = dataset.apply_split(items, dataset.split_thresholds(split))
        plan = spark._jvm.PythonSQLUtils.explainString(result._jdf.queryExecution(), "formatted")
        assert not re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[[^\]]*content", plan)
        assert result.where("split = 'train'").count() == 79
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
