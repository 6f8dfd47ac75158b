"""Data-set preparation and ingest reports, and the whole preparation and ingest jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.operators import dataset, dedup, features, uploads
from labelfold.plans import inputs
from labelfold.settings import run_folder, saved, shared_root
from labelfold.sources import files as file_source
from labelfold.sources import versions
from labelfold.sources.splits import append_split, read_split, write_split

BATCH_SIZE = 64
# Images changed from this time on join the prepared data set by an update.
UPDATE_SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)
# Ids of new items are sent whole to every task up to this many.
MAX_BROADCAST_ITEMS = 1_000_000


def scan_labeled_files(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled image items of the raw file tree."""
    return inputs.items(spark, tables).drop("content")


def scan_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Listed files that are not items, with the first excluding reason."""
    return file_source.scan_rejects(inputs.files(spark, tables), inputs.IMAGE_ROOT)


def select_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Items of the requested classes with their class size."""
    return inputs.selected(spark, tables).select("item_id", "label", "path", "n_class_items")


def missing_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Requested classes without any item."""
    return dataset.missing_classes(inputs.items(spark, tables).select("label"), inputs.catalog(spark, tables))


def class_index(spark: SparkSession, tables: str) -> DataFrame:
    """The working classes numbered in binary order."""
    return inputs.classes(spark, tables)


def seeded_shuffle(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded permutation rank of the selected items within each class."""
    chosen = inputs.selected(spark, tables).select("item_id", "label")
    return dataset.seeded_shuffle(chosen, inputs.SEED).select("item_id", "label", "rank")


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Exact 80/20 split of the selected items per class."""
    return inputs.split(spark, tables).select("item_id", "label", "path", "split")


def split_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per class, items that change split under seed 7 or under ratio 0.7 instead of 42 and 0.8."""
    chosen = dataset.requested_items(inputs.items(spark, tables), inputs.catalog(spark, tables))
    return dataset.split_drift(chosen.select("item_id", "label"), inputs.SEED, inputs.RATIO)


def split_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class split totals with a grand-total row."""
    return dataset.split_summary(inputs.split(spark, tables), inputs.catalog(spark, tables))


def assign_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Upload batch numbers of the training items."""
    train = inputs.split(spark, tables).filter(F.col("split") == "train")
    return dataset.assign_batches(train, BATCH_SIZE)


def flag_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted or duplicate status of each training item by identical bytes."""
    return dedup.flag_duplicates(inputs.train_items_with_content(spark, tables))


def ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted and duplicate counts per class and batch, with the accepted total."""
    return uploads.ingest_summary(assign_batches(spark, tables), flag_duplicates(spark, tables))


def _digests(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.with_digest(inputs.items(spark, tables).select("item_id", "label", "path", "content"))


def duplicate_content_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of items carrying identical bytes."""
    return dedup.duplicate_content_groups(_digests(spark, tables))


def cross_split_leakage(spark: SparkSession, tables: str) -> DataFrame:
    """Test items whose bytes also occur among training items."""
    hashed = _digests(spark, tables).select("path", dedup.DIGEST)
    split = inputs.split(spark, tables).select("item_id", "label", "path", "split")
    return dedup.cross_split_leakage(split.join(hashed, "path"))


def leakage_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, test accuracy on items leaked from training bytes versus the clean rest."""
    return dedup.leakage_effect(inputs.test_predictions(spark, tables), cross_split_leakage(spark, tables))


def approx_distinct_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct images per class folder."""
    return dedup.approx_distinct_contents(inputs.items(spark, tables).select("label", "content"))


def upload_status_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Upload outcomes per tag and status from the service's log."""
    return uploads.upload_status_summary(inputs.uploads(spark, tables))


def upload_batch_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch accepted and duplicate counts from the service's statuses."""
    return uploads.upload_batch_report(inputs.uploads(spark, tables))


def upload_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Train items never accepted and test items uploaded for training."""
    return uploads.upload_reconciliation(inputs.split(spark, tables), inputs.uploads(spark, tables))


def _write_dataset(items: DataFrame, catalog: DataFrame, folder: str) -> None:
    """Write the reports and the split data set of ``items`` to a new folder.

    The split is decided on ids; the bytes are never shuffled, because the split is applied to them
    through a broadcast of one threshold per class.
    """
    dataset.missing_classes(items.select("label"), catalog).write.parquet(f"{folder}/missing_classes")
    split = dataset.stratified_split(items.select("item_id", "label"), inputs.RATIO, inputs.SEED)
    dataset.split_summary(split, catalog).write.parquet(f"{folder}/split_summary")
    thresholds = dataset.split_thresholds(split, inputs.SEED)
    with_split = dataset.apply_split(items.select("item_id", "label", "length", "content"), thresholds, inputs.SEED)
    write_split(with_split, f"{folder}/items")


def _dataset_registry(spark: SparkSession, output: str | None) -> str:
    return output or f"{shared_root(spark)}/labelfold/datasets"


def prepare_dataset(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole preparation job: scan, select, split 80/20 with seed 42, write, read back.

    Publishes a new version of the data set ``prepared`` in ``output`` (default: ``labelfold/datasets`` in
    the shared work folder), which replaces the earlier one for readers. Its folder holds the reports
    ``missing_classes`` and ``split_summary``, and ``items`` partitioned by split and label with the bytes.
    """
    registry = _dataset_registry(spark, output)
    folder = versions.new_folder(registry)
    catalog = inputs.catalog(spark, tables)
    _write_dataset(dataset.requested_items(inputs.items(spark, tables), catalog), catalog, folder)
    versions.publish(spark, registry, "prepared", folder)
    return read_split(spark, f"{versions.find(spark, registry, 'prepared')}/items")


def add_new_items(arrivals: DataFrame, catalog: DataFrame, folder: str, since: datetime) -> int:
    """Add those ``arrivals`` that a written data set lacks; returns their number.

    Earlier items keep their split, and their files are not touched. A summary of the whole split is written
    to a folder of its own under ``split_summaries``. Adding the same arrivals again changes nothing.
    """
    spark = arrivals.sparkSession
    kept = read_split(spark, f"{folder}/items").select("item_id", "label", "split")
    new = saved(arrivals.select("item_id", "label").join(kept, "item_id", "left_anti"), "new-items")
    n_new, n_arrivals = new.count(), arrivals.count()
    if not n_new:
        return 0
    split = saved(dataset.extend_split(new, kept, inputs.RATIO, inputs.SEED), "new-split")
    content = arrivals.select("item_id", "label", "length", "content")
    if n_new < n_arrivals:  # some are there already; else the bytes need no join by item
        ids = new.select("item_id")
        content = content.join(F.broadcast(ids) if n_new <= MAX_BROADCAST_ITEMS else ids, "item_id", "left_semi")
    with_split = dataset.apply_split(content, dataset.split_thresholds(split, inputs.SEED), inputs.SEED)
    whole = saved(kept.unionByName(split), "whole-split")
    append_split(with_split.withColumn("added_since", F.lit(since)), f"{folder}/items")
    dataset.split_summary(whole, catalog).write.parquet(versions.new_folder(f"{folder}/split_summaries"))
    return n_new


def extend_dataset(
    spark: SparkSession, tables: str, since: datetime = UPDATE_SINCE, output: str | None = None
) -> DataFrame:
    """Whole update job: add images that arrived from ``since`` on, moving no earlier one between train and test.

    The data set is the one published as ``extended`` in ``output`` (default: a fresh folder); where there is
    none yet, it is first prepared from the earlier images. Returns the whole data set read back, where
    ``is_new`` marks what this update added. Running it again changes nothing.
    """
    registry = output or run_folder(spark, "extend_dataset")
    catalog = inputs.catalog(spark, tables)
    items = dataset.requested_items(inputs.items(spark, tables), catalog)
    folder = versions.published(spark, registry, "extended")
    if folder is None:
        folder = versions.new_folder(registry)
        _write_dataset(items.where(F.col("modification_time") < F.lit(since)), catalog, folder)
        versions.publish(spark, registry, "extended", folder)
    add_new_items(items.where(F.col("modification_time") >= F.lit(since)), catalog, folder, since)
    extended = read_split(spark, f"{folder}/items", with_additions=True)
    is_new = F.coalesce(F.col("added_since") == F.lit(since), F.lit(False))
    return extended.select("item_id", "label", "split", is_new.alias("is_new"), "length", "content")


def prepare_image_folder(
    spark: SparkSession, root: str, catalog: DataFrame, output: str | None = None
) -> DataFrame:
    """Whole preparation job on an image folder ``<root>/<label>/<name>`` with JPEG, PNG and BMP files.

    Every class folder is split 80/20 with seed 42. Publishes a new version of the data set ``prepared`` in
    ``output`` (default: a fresh folder), with the reports ``missing_classes`` (requested by ``catalog`` but
    without a folder), ``split_summary`` and ``undecodable``, and the ``features`` that this returns: one row
    for each file that decodes, with ``format`` by its bytes, size in pixels and pooled colours. Spark's image
    source decodes the files, at the speed of the JVM's codecs.
    """
    registry = output or run_folder(spark, "prepare_image_folder")
    folder = versions.new_folder(registry)
    # Opening many small files takes longer than reading them, so they are copied into a table once.
    files = saved(file_source.read_file_tree(spark, root), "folder-files")
    _write_dataset(files, catalog, folder)
    about = read_split(spark, f"{folder}/items").select("item_id", "split", file_source.file_format(F.col("content")).alias("format"))
    pixels = saved(features.tree_features(file_source.read_image_tree(spark, root)), "folder-features")
    pixels.where("not decoded").select("item_id", "label").write.parquet(f"{folder}/undecodable")
    decoded = pixels.where("decoded").join(about, "item_id")
    decoded.select("item_id", "label", "split", "format", "height", "width", "features").write.parquet(f"{folder}/features")
    versions.publish(spark, registry, "prepared", folder)
    return spark.read.parquet(f"{folder}/features")


def upload_training_set(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole ingest job: batch manifest, duplicate flags and per-batch accepted counts.

    Writes ``batches`` and ``ingest_summary`` under ``output`` and returns one row per training
    item with its batch, status and kept item. Folders that exist there are an error.
    """
    out = output or run_folder(spark, "upload_training_set")
    batches = assign_batches(spark, tables)
    batches.write.parquet(f"{out}/batches")
    batches = spark.read.parquet(f"{out}/batches")
    flags = flag_duplicates(spark, tables)
    flags.write.parquet(f"{out}/flags")
    flags = spark.read.parquet(f"{out}/flags")
    uploads.ingest_summary(batches, flags).write.parquet(f"{out}/ingest_summary")
    return batches.join(flags.select("item_id", "status", "kept_item_id"), "item_id").select(
        "item_id", "label", "batch_no", "status", "kept_item_id"
    )
