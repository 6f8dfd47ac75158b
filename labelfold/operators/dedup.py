"""Byte-identical content across items: duplicates, groups, leakage and distinct estimates.

Bytes are hashed (SHA-256) where they are read, so only 64-character digests and ids cross the
network; the image payload is never shuffled. A digest shared by a large share of the items is
a skewed key: the per-digest aggregates combine map-side and are written before they are joined
back, so that adaptive execution can split the skewed side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.settings import saved

DIGEST = "content_sha256"


def with_digest(items: DataFrame) -> DataFrame:
    """Replace ``content`` by its lowercase hex SHA-256 digest."""
    return items.withColumn(DIGEST, F.sha2(F.col("content"), 256)).drop("content")


def flag_duplicates(items: DataFrame) -> DataFrame:
    """Mark each item ``OK`` (smallest ``item_id`` of its digest) or ``OKDuplicate``.

    ``items`` carries ``item_id``, ``label`` and ``content_sha256``; labels play no part.
    """
    kept = saved(items.groupBy(DIGEST).agg(F.min("item_id").alias("kept_item_id")), "kept-items")
    joined = items.join(kept, DIGEST)
    return joined.select(
        "item_id",
        "label",
        F.when(F.col("item_id") == F.col("kept_item_id"), "OK").otherwise("OKDuplicate").alias("status"),
        "kept_item_id",
    )


def duplicate_content_groups(items: DataFrame) -> DataFrame:
    """Digests carried by two or more items, with their sorted distinct labels."""
    groups = items.groupBy(DIGEST).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.min("item_id").alias("first_item_id"),
    )
    return groups.filter(F.col("n_items") >= 2).select(
        DIGEST, "n_items", F.size("labels").cast("long").alias("n_labels"), "labels", "first_item_id"
    )


def cross_split_leakage(split_items: DataFrame) -> DataFrame:
    """Test items whose bytes also occur among training items, in any class.

    Reports the smallest matching training item, its label and the number of training copies.
    """
    train = split_items.filter(F.col("split") == "train").groupBy(DIGEST).agg(
        F.min(F.struct("item_id", "label")).alias("_first"),
        F.count(F.lit(1)).alias("n_train_copies"),
    )
    train = saved(train, "train-digests")
    test = split_items.filter(F.col("split") == "test").select("item_id", "label", DIGEST)
    joined = test.join(train, DIGEST)
    return joined.select(
        "item_id",
        "label",
        F.col("_first.item_id").alias("train_item_id"),
        F.col("_first.label").alias("train_label"),
        (F.col("_first.label") == F.col("label")).alias("same_label"),
        "n_train_copies",
    )


def approx_distinct_contents(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact item count and a HyperLogLog++ estimate of distinct contents per label.

    The sketch hashes the bytes in place (no digest, no shuffle of content) and merges map-side.
    The estimate is capped at the exact item count, which it can never truly exceed.
    """
    agg = items.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.approx_count_distinct("content", rsd).alias("_est"),
    )
    return agg.select("label", "n_items", F.least(F.col("_est"), F.col("n_items")).alias("approx_distinct"))


def leakage_effect(predictions: DataFrame, leaked: DataFrame) -> DataFrame:
    """Per model: test accuracy overall, on leaked items and on the clean remainder.

    ``leaked`` lists test ``item_id``s whose bytes also occur among training items (from
    :func:`cross_split_leakage`). A gap between the two accuracies shows how much duplicated
    bytes inflate the test metrics. Accuracies are null for an empty part.
    """
    flagged = predictions.join(leaked.select("item_id").withColumn("_leaked", F.lit(True)), "item_id", "left")
    is_leaked = F.coalesce(F.col("_leaked"), F.lit(False))
    right = F.col("predicted_label") == F.col("true_label")
    agg = flagged.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(right).alias("_right"),
        F.count_if(is_leaked).alias("n_leaked"),
        F.count_if(is_leaked & right).alias("_leaked_right"),
    )
    n_clean = F.col("n") - F.col("n_leaked")
    return agg.select(
        "model",
        "n",
        (F.col("_right") / F.col("n")).alias("accuracy"),
        "n_leaked",
        F.try_divide(F.col("_leaked_right").cast("double"), F.col("n_leaked")).alias("accuracy_leaked"),
        F.try_divide((F.col("_right") - F.col("_leaked_right")).cast("double"), n_clean).alias("accuracy_clean"),
    )
