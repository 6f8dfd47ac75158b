"""Data sets that are prepared again, and data sets that grow."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from labelfold.operators.dataset import extend_split, stratified_split
from labelfold.plans import inputs

SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture
def collection(spark, tmp_path):
    """Tables made up for the test; each call of the returned function writes a collection of so many images a class."""

    def write(name: str, counts: dict[str, tuple[int, int]]) -> str:
        rows = []
        for label, (earlier, new) in counts.items():
            for k in range(earlier + new):
                month = 2 if k < earlier else 3
                content = f"{label}{k}".encode()
                rows.append((f"{inputs.IMAGE_ROOT}{label}/{k}.png", datetime(2026, month, 5, tzinfo=timezone.utc), len(content), content))
        folder = str(tmp_path / name)
        files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
        files.repartition(3).write.parquet(f"{folder}/image_files.parquet")
        labels = [("a b", None, True), ("piña+", "Piña", True), ("only new", None, True), ("absent", None, True), ("other", None, False)]
        spark.createDataFrame(labels, "label string, display_name string, in_scope boolean").write.parquet(f"{folder}/class_catalog.parquet")
        return folder

    return write


def rows_of(data) -> dict:
    rows = data.collect()
    assert len({r["item_id"] for r in rows}) == len(rows)
    return {r["item_id"]: r.asDict() for r in rows}


def test_new_items_are_taken_in_seeded_order(spark):
    kept = spark.createDataFrame([("a", "train")] * 3 + [("a", "test")] * 2, "label string, split string")
    new = spark.createDataFrame([(f"a/{k}", "a") for k in range(6)], "item_id string, label string")
    split = {r["item_id"]: r["split"] for r in extend_split(new, kept).collect()}
    order = [r["item_id"] for r in new.orderBy(F.md5(F.concat(F.lit("42:"), "item_id"))).collect()]
    assert [split[i] for i in order] == ["train"] * 5 + ["test"]
