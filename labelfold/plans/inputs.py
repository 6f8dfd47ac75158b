"""The standard chain from raw tables to split items and test predictions.

The defaults describe the pose-image collection: files listed under ``IMAGE_ROOT``, a split of
80/20 per class with seed 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.operators import dataset, scoring
from labelfold.sources.files import scan_labeled_files
from labelfold.sources.tables import read_table

# Root of the raw image tree as it appears in listed paths; item ids are paths relative to it.
IMAGE_ROOT = "file:/mnt/poses/raw/"
SEED = 42
RATIO = 0.8


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "class_catalog")


def versions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_versions")


def files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "image_files")


def responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "scorer_responses")


def uploads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "upload_results")


def items(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled item of the image tree (content available, pruned when unused)."""
    return scan_labeled_files(files(spark, tables), IMAGE_ROOT)


def selected(spark: SparkSession, tables: str, min_count: int = 1) -> DataFrame:
    """Items of the requested classes."""
    return dataset.select_classes(items(spark, tables), catalog(spark, tables), min_count)


def split(spark: SparkSession, tables: str, seed: int = SEED, ratio: float = RATIO) -> DataFrame:
    """Selected items with ``rank`` and ``split`` (no content: only ids travel through shuffles)."""
    chosen = dataset.requested_items(items(spark, tables), catalog(spark, tables)).select("item_id", "label", "path")
    return dataset.stratified_split(chosen, ratio, seed)


def classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class list C with ``label_idx`` and display names (labels of the selected items)."""
    cat = catalog(spark, tables)
    chosen = dataset.requested_items(items(spark, tables).select("label"), cat)
    return dataset.class_index(chosen, cat)


def clean(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.clean_scorer_responses(responses(spark, tables), IMAGE_ROOT)


def predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Valid predictions of split items (train and test)."""
    return scoring.top_prediction(clean(spark, tables), split(spark, tables))


def test_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions of the held-out items, the input of every metric."""
    return scoring.test_predictions(predictions(spark, tables))


def train_items_with_content(spark: SparkSession, tables: str) -> DataFrame:
    """Training items with their bytes' SHA-256, hashed where the bytes are read."""
    hashed = items(spark, tables).select("path", F.sha2("content", 256).alias("content_sha256"))
    train = split(spark, tables).filter(F.col("split") == "train")
    return train.join(hashed, "path")
