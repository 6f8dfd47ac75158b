"""Labelled items from a file listing: ``<root>/<label>/<name>``, the folder is the label.

The listing has the columns of Spark's ``binaryFile`` source (``path``, ``modification_time``,
``length``, ``content``), so the same rules apply to a parquet copy of a listing and to a live
``spark.read.format("binaryFile")`` scan. Content is never inspected here; Catalyst prunes the
bytes from the scan unless a caller asks for them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.settings import piece_count

# File name endings that make a file an image item, compared after lower-casing.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".bmp")

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("root_file", "nested", "hidden_name", "wrong_extension", "empty")


def _has_image_extension(name: Column) -> Column:
    lowered = F.lower(name)
    test = F.lit(False)
    for ext in IMAGE_EXTENSIONS:
        test = test | lowered.endswith(ext)
    return test


def filter_extensions(items: DataFrame, extensions=IMAGE_EXTENSIONS, name_col: str = "name") -> DataFrame:
    """Keep rows whose file name ends in one of ``extensions``, ignoring case; bytes are not checked."""
    lowered = F.lower(F.col(name_col))
    test = F.lit(False)
    for ext in extensions:
        test = test | lowered.endswith(ext.lower())
    return items.filter(test)


def classify_files(files: DataFrame, root: str) -> DataFrame:
    """Add ``label``, ``name`` and ``reason`` (null for an item) to every listed file.

    ``root`` is the listing root including its trailing slash. Label and name are taken exactly
    as stored: no trimming, case folding or Unicode normalisation.
    """
    rel = F.when(F.col("path").startswith(root), F.substring("path", len(root) + 1, 1 << 30))
    slash = F.instr(rel, "/")
    first = F.when(slash > 1, F.substring_index(rel, "/", 1))
    rest = F.when(slash > 1, F.expr(f"substring(path, {len(root)} + instr(substring(path, {len(root) + 1}), '/') + 1)"))
    reason = (
        F.when(first.isNull(), F.lit("root_file"))
        .when(F.instr(rest, "/") > 0, F.lit("nested"))
        .when(rest.startswith("_") | rest.startswith("."), F.lit("hidden_name"))
        .when(~_has_image_extension(rest), F.lit("wrong_extension"))
        .when(F.col("length") <= 0, F.lit("empty"))
    )
    return files.withColumns({"label": first, "name": rest, "reason": reason})


def scan_labeled_files(files: DataFrame, root: str) -> DataFrame:
    """Items of a listing: one folder below ``root``, an image extension, not hidden, not empty.

    ``item_id`` is ``<label>/<name>``, unique even when a name repeats across classes. The bytes
    stay available as ``content`` for callers that need them.
    """
    classified = classify_files(files, root)
    return classified.filter(F.col("reason").isNull()).select(
        F.concat_ws("/", "label", "name").alias("item_id"),
        "label",
        "name",
        "path",
        "length",
        "modification_time",
        "content",
    )


def scan_rejects(files: DataFrame, root: str) -> DataFrame:
    """Listed files that are not items, with the first reason that excludes each."""
    classified = classify_files(files, root)
    return classified.filter(F.col("reason").isNotNull()).select(
        "path", F.when(F.col("reason") != "root_file", F.col("label")).alias("label"), "reason", "length"
    )


def _class_folders(root: str) -> str:
    """Glob of the class folders, so that one listing per folder finds all its files, but no nested ones."""
    return root.rstrip("/") + "/*"


def _in_class_folder(path: Column, root: str) -> Column:
    """Whether a listed file lies in a folder below ``root``; the glob also finds files in ``root`` itself."""
    folder = re.sub(r"^[\w+.-]+:(//[^/]*)?", "", root.rstrip("/"))
    tail = F.substring_index(path, "/", -2)
    return F.substring(path, F.lit(1), F.length(path) - F.length(tail) - 1).endswith(folder)


def in_few_tasks(files: DataFrame) -> DataFrame:
    """Small files read by no more tasks than the session's work is split into.

    Spark counts every file as 4 MB at least, so that a folder of small images takes a task for some ten of them.
    """
    spark = files.sparkSession
    return files.coalesce(max(piece_count(spark), spark.sparkContext.defaultParallelism))


def read_binary_tree(spark: SparkSession, root: str) -> DataFrame:
    """List a real image tree ``<root>/<label>/<name>`` with Spark's ``binaryFile`` source.

    Nested folders are not read. Spark itself skips empty files and names starting with ``_`` or ``.``. The
    source's ``modificationTime`` column is renamed to ``modification_time``, as in stored listings.
    """
    listing = in_few_tasks(spark.read.format("binaryFile").load(_class_folders(root)))
    return listing.where(_in_class_folder(F.col("path"), root)).withColumnRenamed("modificationTime", "modification_time")


def file_format(content: Column) -> Column:
    """``jpeg``, ``png`` or ``bmp`` by the first bytes of a file, whatever its name says; else null."""
    start = F.hex(F.substring(content, 1, 4))
    return F.when(start.startswith("FFD8FF"), "jpeg").when(start == "89504E47", "png").when(start.startswith("424D"), "bmp")


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Items of a real image tree with their bytes: ``item_id``, ``label``, ``name``, ``length`` and ``content``."""
    parts = F.split("path", "/")
    items = read_binary_tree(spark, root).select(
        F.element_at(parts, -2).alias("label"), F.element_at(parts, -1).alias("name"), "length", "content"
    )
    return items.where(_has_image_extension(F.col("name"))).select(F.concat_ws("/", "label", "name").alias("item_id"), "*")


def read_image_tree(spark: SparkSession, root: str) -> DataFrame:
    """Items of a real image tree, decoded by Spark's ``image`` source (JPEG, PNG, BMP, GIF).

    Columns ``item_id``, ``label``, ``name`` and the source's ``image``. Files with another
    extension are left out; an image that does not decode keeps its row, with height -1.
    """
    images = in_few_tasks(spark.read.format("image").load(_class_folders(root)))
    # The source gives paths as URLs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("image.origin"), F.lit("+"), F.lit("%2B")))
    images = images.where(_in_class_folder(path, root))
    items = images.select(F.element_at(F.split(path, "/"), -2).alias("label"), F.element_at(F.split(path, "/"), -1).alias("name"), "image")
    return items.where(_has_image_extension(F.col("name"))).select(F.concat_ws("/", "label", "name").alias("item_id"), "*")
