"""Preparing a labelled data set: class selection, class index, seeded shuffle and exact split.

All per-class counts are map-side aggregates over K classes joined back to the items; ranks use
the balanced ordering of :mod:`labelfold.operators.ordering`, so a class holding most of the
rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.functions.columns import display_or_label, seeded_order_key
from labelfold.functions.sizing import BROADCAST_BYTES_LIMIT, broadcast_if_small, estimated_size
from labelfold.operators.ordering import rank_within
from labelfold.settings import materialize

# Per-class rows are sent whole to every task up to this many classes.
MAX_BROADCAST_CLASSES = 1_000_000


def requested_labels(catalog: DataFrame) -> DataFrame:
    """Labels the catalog asks for (``in_scope`` true), for semi joins (repeats do no harm)."""
    return catalog.filter(F.col("in_scope")).select("label")


def _provably_small(df: DataFrame) -> bool:
    size = estimated_size(df)
    return size is not None and size <= BROADCAST_BYTES_LIMIT


def requested_items(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items whose label equals a requested label byte for byte (case, spaces, accents matter)."""
    requested = requested_labels(catalog)
    return items.join(F.broadcast(requested) if _provably_small(requested) else requested, "label", "left_semi")


def select_classes(items: DataFrame, catalog: DataFrame, min_count: int = 1) -> DataFrame:
    """Items whose label equals a requested label byte for byte, in classes of >= ``min_count``.

    Adds ``n_class_items``, the label's item count.
    """
    small = _provably_small(requested_labels(catalog))
    kept = requested_items(items, catalog)
    counts = kept.groupBy("label").agg(F.count(F.lit(1)).alias("n_class_items"))
    counts = counts.filter(F.col("n_class_items") >= min_count)
    # The counts have at most one row per requested label, so when the requested labels are
    # provably small the counts are too; broadcasting them keeps a label that holds most of
    # the items from landing in a single join task.
    return kept.join(F.broadcast(counts) if small else counts, "label")


def with_display_names(df: DataFrame, catalog: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add display names for label columns: ``cols`` maps a label column to its new name column.

    The catalog's display name is used, or the label itself when the label is not in the
    catalog or its display name is null. The catalog is joined by broadcast when provably small.
    """
    names = broadcast_if_small(catalog.select("label", "display_name"))
    out = df
    for label_col, display_col in cols.items():
        side = names.select(F.col("label").alias("_dn_label"), F.col("display_name").alias("_dn_name"))
        out = out.join(side, out[label_col].eqNullSafe(side["_dn_label"]), "left").withColumn(
            display_col, display_or_label(F.col("_dn_name"), F.col(label_col))
        ).drop("_dn_label", "_dn_name")
    return out


def missing_classes(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested classes with no item of exactly that label; the run goes on without them."""
    present = items.select("label").distinct()
    wanted = catalog.filter(F.col("in_scope"))
    return wanted.join(present, "label", "left_anti").select(
        "label", display_or_label(F.col("display_name"), F.col("label")).alias("display_name")
    )


def class_index(selected: DataFrame, catalog: DataFrame) -> DataFrame:
    """The class list: distinct labels of the selected items numbered in binary order from 0.

    The K labels are gathered into one sorted array and numbered by ``posexplode``; no window
    and no item-level sort is involved.
    """
    labels = selected.select("label").distinct()
    numbered = labels.agg(F.array_sort(F.collect_list("label")).alias("_labels")).select(
        F.posexplode("_labels").alias("label_idx", "label")
    )
    names = broadcast_if_small(catalog.select("label", "display_name"))
    return numbered.join(names, "label", "left").select(
        "label",
        F.col("label_idx").cast("int").alias("label_idx"),
        display_or_label(F.col("display_name"), F.col("label")).alias("display_name"),
    )


def class_array(classes: DataFrame):
    """The sorted class labels as one array-valued scalar subquery column.

    Lets operators expand rows over the class list (one-vs-rest, dense matrices) without a
    cross join and without collecting anything to the driver.
    """
    return classes.agg(F.array_sort(F.collect_list("label"))).scalar()


def seeded_shuffle(selected: DataFrame, seed: int = 42, size_col: str | None = None) -> DataFrame:
    """Reproducible permutation within each class: ``rank`` by MD5 of ``'<seed>:<item_id>'``.

    Ties (equal digests) fall back to ``item_id``. Independent of partitioning and input order.
    ``size_col`` optionally adds the class size, which the ranking knows anyway.
    """
    keyed = selected.withColumn("_order_key", seeded_order_key(seed, F.col("item_id")))
    # The first three hex digits of the digest cut every class into 4096 even, ordered pieces.
    piece = F.conv(F.substring("_order_key", 1, 3), 16, 10).cast("int")
    ranked = rank_within(keyed, ["label"], ["_order_key", "item_id"], rank_col="rank", piece=piece,
                         group_size_col=size_col)
    return ranked.drop("_order_key")


def stratified_split(
    selected: DataFrame, ratio: float = 0.8, seed: int = 42, count_col: str = "n_class_items"
) -> DataFrame:
    """Exact split: the first ``floor(n * ratio)`` ranked items of each class go to ``train``.

    The cut is computed in double precision (``floor(90 * 0.7)`` is 62). ``count_col`` holds the
    class size; when absent it comes from the ranking's piece summary, without another pass.
    """
    present = count_col in selected.columns
    ranked = seeded_shuffle(selected, seed, size_col=None if present else count_col)
    cut = F.floor(F.col(count_col).cast("double") * F.lit(float(ratio)))
    return ranked.withColumn("split", F.when(F.col("rank") <= cut, "train").otherwise("test"))


def split_summary(split: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-class totals of a split with display names, plus a grand-total row.

    Items are aggregated once to K rows; the total, present also for an empty
    split, is one aggregate over those K rows.
    """
    per_class = split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    per_class = materialize(per_class)
    total = per_class.agg(
        F.lit(None).cast("string").alias("label"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_total", "n_train", "n_test")],
        F.count(F.lit(1)).alias("n_classes"),
        F.lit(True).alias("is_total"),
    )
    rolled = per_class.select("*", F.lit(1).alias("n_classes"), F.lit(False).alias("is_total")).unionByName(total)
    names = catalog.select("label", "display_name")
    return rolled.join(names, "label", "left").select(
        "label",
        F.when(~F.col("is_total"), display_or_label(F.col("display_name"), F.col("label"))).alias("display_name"),
        F.col("n_total").cast("long"),
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
        F.col("n_classes").cast("long"),
        "is_total",
    )


def assign_batches(train: DataFrame, size: int = 64) -> DataFrame:
    """Upload batches of ``size`` items that never mix classes, numbered from 1 per class.

    Items are numbered in ascending ``item_id`` within their class; the last batch may be short.
    """
    ranked = rank_within(train.select("item_id", "label"), ["label"], ["item_id"], rank_col="_n")
    return ranked.select(
        "item_id", "label", (F.floor((F.col("_n") - 1) / F.lit(size)) + 1).cast("int").alias("batch_no")
    )


def split_thresholds(split: DataFrame, seed: int = 42) -> DataFrame:
    """Per class, the order key of its last training item (at most K rows).

    An item is in train exactly when ``(md5 key, item_id)`` is at most its class's threshold,
    so the split can be applied to wide rows (image bytes) with a broadcast of K rows instead
    of a shuffle of the bytes.
    """
    last_train = split.filter(F.col("split") == "train").groupBy("label").agg(
        F.max(F.struct(seeded_order_key(seed, F.col("item_id")).alias("key"), F.col("item_id").alias("id"))).alias(
            "threshold"
        )
    )
    return last_train


def apply_split(items: DataFrame, thresholds: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``split`` to items of the split's classes using the per-class thresholds."""
    key = F.struct(seeded_order_key(seed, F.col("item_id")).alias("key"), F.col("item_id").alias("id"))
    # One row per class. Their number is counted, since an estimate would follow the item table.
    thresholds = materialize(thresholds)
    if thresholds.count() <= MAX_BROADCAST_CLASSES:
        thresholds = F.broadcast(thresholds)
    joined = items.join(thresholds, "label", "left")
    is_train = F.col("threshold").isNotNull() & (key <= F.col("threshold"))
    return joined.withColumn("split", F.when(is_train, "train").otherwise("test")).drop("threshold")


def extend_split(new: DataFrame, kept: DataFrame, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Split items that join a data set whose earlier items ``kept`` (``label``, ``split``) stay where they are.

    Each class gets as many new training items, in seeded order, as bring it to exactly ``floor(n * ratio)``
    of all its ``n`` items. Both inputs are narrow; classes may be new to the data set.
    """
    before = kept.groupBy("label").agg(
        F.count(F.lit(1)).alias("_kept"), F.count_if(F.col("split") == "train").alias("_kept_train")
    )
    ranked = seeded_shuffle(new, seed, size_col="_new").join(before, "label", "left")
    in_all = F.col("_new") + F.coalesce("_kept", F.lit(0))
    quota = F.floor(in_all.cast("double") * F.lit(float(ratio))) - F.coalesce("_kept_train", F.lit(0))
    split = F.when(F.col("rank") <= quota, "train").otherwise("test")
    return ranked.withColumn("split", split).select(*new.columns, "split")


def split_drift(selected: DataFrame, seed: int = 42, ratio: float = 0.8, other_seed: int = 7,
                other_ratio: float = 0.7) -> DataFrame:
    """Per class: items whose split changes under another seed, and under another ratio.

    Shows how much a published split depends on its seed and ratio. Both alternative splits
    are exact per-class cuts of their own seeded orders; items are compared by ``item_id``.
    """
    base = stratified_split(selected.select("item_id", "label"), ratio, seed).select(
        "item_id", "label", F.col("split").alias("_base"), "rank", "n_class_items"
    )
    by_seed = stratified_split(selected.select("item_id", "label"), ratio, other_seed).select(
        "item_id", F.col("split").alias("_other_seed")
    )
    other_cut = F.floor(F.col("n_class_items").cast("double") * F.lit(float(other_ratio)))
    joined = base.join(by_seed, "item_id").withColumn(
        "_other_ratio", F.when(F.col("rank") <= other_cut, "train").otherwise("test")
    )
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("_base") == "train").alias("n_train"),
        F.count_if(F.col("_base") != F.col("_other_seed")).alias("n_moved_by_seed"),
        F.count_if(F.col("_base") != F.col("_other_ratio")).alias("n_moved_by_ratio"),
    )
