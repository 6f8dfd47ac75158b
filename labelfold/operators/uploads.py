"""The hosted service's upload log and the ingest job's own batch accounting.

Resent log lines repeat an ``upload_id`` with identical values. Counting them once never needs
a separate de-duplication pass: lines are first reduced per (key, upload_id) with map-side
combining, and the reports aggregate those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.functions.sizing import broadcast_if_small

ACCEPTED = ("OK", "OKDuplicate")


def upload_status_summary(uploads: DataFrame) -> DataFrame:
    """Distinct uploads and batches per (tag, status), plus per-status totals over all tags."""
    per_batch = uploads.groupBy("tag_name", "status", "batch_id").agg(
        F.count_distinct("upload_id").alias("_n")
    )
    by_tag = per_batch.groupBy("tag_name", "status").agg(
        F.sum("_n").cast("long").alias("n_images"), F.count(F.lit(1)).alias("n_batches")
    )
    by_status = per_batch.groupBy("status").agg(
        F.sum("_n").cast("long").alias("n_images"), F.count_distinct("batch_id").alias("n_batches")
    ).select(F.lit(None).cast("string").alias("tag_name"), "status", "n_images", "n_batches")
    return by_tag.unionByName(by_status)


def upload_batch_report(uploads: DataFrame) -> DataFrame:
    """Accepted, duplicate and other uploads per (tag, upload call), plus a total row."""
    lines = uploads.groupBy("tag_name", "batch_id", "upload_id").agg(
        F.max("status").alias("status"), F.min("uploaded_at").alias("uploaded_at")
    )
    per_batch = lines.groupBy("tag_name", "batch_id").agg(
        F.count_if(F.col("status") == "OK").alias("n_ok"),
        F.count_if(F.col("status") == "OKDuplicate").alias("n_duplicate"),
        F.count_if(~F.col("status").isin(*ACCEPTED)).alias("n_other"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    )
    total = per_batch.agg(
        F.coalesce(F.sum("n_ok"), F.lit(0)).cast("long").alias("n_ok"),
        F.coalesce(F.sum("n_duplicate"), F.lit(0)).cast("long").alias("n_duplicate"),
        F.coalesce(F.sum("n_other"), F.lit(0)).cast("long").alias("n_other"),
    ).select(
        F.lit(None).cast("string").alias("tag_name"),
        F.lit(None).cast("long").alias("batch_id"),
        "n_ok",
        "n_duplicate",
        "n_other",
        F.lit(None).cast("timestamp").alias("first_uploaded_at"),
    )
    return per_batch.unionByName(total)


def upload_reconciliation(split: DataFrame, uploads: DataFrame) -> DataFrame:
    """Train items the service never accepted and test items that were uploaded for training."""
    per_path = uploads.groupBy("path").agg(
        F.bool_or(F.col("status").isin(*ACCEPTED)).alias("_accepted"),
        F.max_by("status", F.struct("uploaded_at", "upload_id")).alias("last_status"),
        F.count_distinct("upload_id").alias("_lines"),
    )
    joined = split.select("item_id", "label", "split", "path").join(per_path, "path", "left")
    kind = (
        F.when((F.col("split") == "train") & ~F.coalesce(F.col("_accepted"), F.lit(False)), "train_not_accepted")
        .when((F.col("split") == "test") & F.col("_lines").isNotNull(), "test_uploaded")
    )
    return joined.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "item_id", "label", "split", "kind", "last_status",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def ingest_summary(batches: DataFrame, flags: DataFrame) -> DataFrame:
    """Accepted and duplicate counts per (label, batch), plus the accepted total row."""
    joined = batches.select("item_id", "label", "batch_no").join(flags.select("item_id", "status"), "item_id")
    per_batch = joined.groupBy("label", "batch_no").agg(
        F.count_if(F.col("status") == "OK").alias("n_ok"),
        F.count_if(F.col("status") == "OKDuplicate").alias("n_duplicate"),
    )
    total = per_batch.agg(
        F.coalesce(F.sum("n_ok"), F.lit(0)).cast("long").alias("n_ok"),
        F.coalesce(F.sum("n_duplicate"), F.lit(0)).cast("long").alias("n_duplicate"),
    ).select(F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("batch_no"), "n_ok", "n_duplicate")
    return per_batch.unionByName(total)


def seen_contents(uploads: DataFrame, versions: DataFrame, digests: DataFrame) -> DataFrame:
    """Contents (``content_sha256``) that each model's project had received for training before it was trained.

    ``digests`` has the ``path`` and digest of every file, so copies under other names are seen too.
    """
    accepted = uploads.where(F.col("status").isin("OK", "OKDuplicate")).select("project", "path", "uploaded_at")
    trained = broadcast_if_small(versions.select("model", "project", "trained_at"))
    sent = accepted.join(trained, "project").where(F.col("uploaded_at") < F.col("trained_at")).select("model", "path").distinct()
    return sent.join(digests, "path").select("model", "content_sha256").distinct()
