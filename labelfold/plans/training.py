"""Feature extraction, model training and scoring jobs over the image tree and documents."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelfold.functions.columns import score_or_zero
from labelfold.operators import dataset, dedup, errors, features, metrics, models, text
from labelfold.operators.ordering import rank_within
from labelfold.plans import inputs
from labelfold.settings import materialize, run_folder, saved
from labelfold.sources import versions
from labelfold.sources.files import read_image_tree
from labelfold.sources.tables import read_table

# Regularisation strengths compared by the bounded search of a retraining run.
RETRAIN_GRID = (0.0, 0.01, 0.1)
# Shares of the training images that the learning curve tries.
LEARNING_SHARES = (1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0)
# The name under which a classifier of the collection is published.
CLASSIFIER = "image-classifier"
# Letters read per document by the quick (v1) and the longer (v2) language model.
LANGUAGE_VERSIONS = (("v1", 4), ("v2", 12))


def _with_split(spark: SparkSession, tables: str, chosen: DataFrame) -> DataFrame:
    """Selected items with their split, which reaches them by a K-row broadcast."""
    split = inputs.split(spark, tables)
    return dataset.apply_split(chosen, dataset.split_thresholds(split, inputs.SEED), inputs.SEED)


def _split_items_with_content(spark: SparkSession, tables: str) -> DataFrame:
    """Selected items with bytes and split."""
    return _with_split(spark, tables, inputs.selected(spark, tables).select("item_id", "label", "content"))


def collection_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features of every image of the collection, decoded once and saved, for training and scoring alike."""
    items = inputs.items(spark, tables).select("item_id", "label", "content")
    return saved(features.decode_images(items), "collection-features")


def decoded_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features of every selected item, with ``decoded`` false for bytes that are not an image."""
    return features.decode_images(_split_items_with_content(spark, tables))


def image_features(
    spark: SparkSession, tables: str, output: str | None = None, collection: DataFrame | None = None
) -> DataFrame:
    """2 x 2 pooled colour features of each decodable selected item, with its split.

    Images are decoded once; items whose bytes do not decode are
    counted per class and written to ``<output>/decode_failures``. With ``collection``, from
    ``collection_features``, nothing is decoded again.
    """
    out = output or run_folder(spark, "image_features")
    if collection is None:
        decoded = features.decode_images(_split_items_with_content(spark, tables))
    else:
        decoded = _with_split(spark, tables, dataset.requested_items(collection, inputs.catalog(spark, tables)))
    failed = decoded.filter(~F.col("decoded")).groupBy("label").agg(F.count(F.lit(1)).alias("n_failed"))
    failed.write.parquet(f"{out}/decode_failures")
    return decoded.filter(F.col("decoded")).select("item_id", "label", "split", "height", "width", "features")


def decode_failure_report(spark: SparkSession, tables: str) -> DataFrame:
    """Selected items whose bytes do not decode, counted per class."""
    return features.decode_failures(_split_items_with_content(spark, tables))


def _materialised_features(spark: SparkSession, tables: str) -> DataFrame:
    """Decode once and keep the result as a written table; the models read it several times."""
    return saved(image_features(spark, tables), "features")


def train_naive_bayes(spark: SparkSession, tables: str) -> DataFrame:
    """Naive Bayes parameters fitted on the training items' features."""
    feats = image_features(spark, tables).filter(F.col("split") == "train")
    return models.fit_naive_bayes(feats, features.FEATURE_COUNT)


def train_logistic_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression fitted on training features; predictions for the test items."""
    feats = _materialised_features(spark, tables)
    model = models.fit_logistic_regression(feats.filter(F.col("split") == "train"))
    scored = models.score_model(model, feats.filter(F.col("split") == "test"))
    return scored.select("item_id", "label", "predicted_label", "confidence")


def retrain_with_budget(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Bounded search on validation folds of the training rows, refit, predict the test items.

    Adds the compared settings to ``<output>/settings`` (column ``run``), and publishes the chosen model there as the next version
    of ``CLASSIFIER``.
    """
    out = output or run_folder(spark, "retrain_with_budget")
    feats = _materialised_features(spark, tables)
    best, settings = models.search_logistic_regression(feats.filter(F.col("split") == "train"), RETRAIN_GRID)
    settings.write.parquet(f"{out}/settings/run={uuid.uuid4().hex}")
    publish_model(spark, best, out, CLASSIFIER)
    scored = models.score_model(best, feats.filter(F.col("split") == "test"))
    return scored.select("item_id", "label", "predicted_label", "confidence")


def train_and_score_classifier(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole training job: split, features, fit on train, score test, per-class metrics.

    Saves the fitted model and the test predictions (with score maps) under ``output``, where neither may exist.
    """
    out = output or run_folder(spark, "train_and_score_classifier")
    feats = _materialised_features(spark, tables)
    model = models.fit_logistic_regression(feats.filter(F.col("split") == "train"))
    model.save(f"{out}/model")
    scored = models.score_model(model, feats.filter(F.col("split") == "test"))
    preds = scored.select(
        F.lit("trained").alias("model"), "item_id", F.col("label").alias("true_label"),
        "predicted_label", "confidence", "scores",
    )
    preds.write.parquet(f"{out}/test_predictions")
    preds = spark.read.parquet(f"{out}/test_predictions")
    report = metrics.class_report(preds, inputs.classes(spark, tables))
    return report.select("label", "precision", "recall", "f1", "support")


def publish_model(spark: SparkSession, model: PipelineModel, registry: str, name: str) -> int:
    """Save ``model`` as the next version of ``name``; other versions and names stay as they are."""
    folder = versions.new_folder(registry)
    model.save(folder)
    return versions.publish(spark, registry, name, folder)


def publish_classifier(
    spark: SparkSession, tables: str, registry: str, name: str = CLASSIFIER, collection: DataFrame | None = None
) -> int:
    """Train a classifier on the training items and publish it under ``name``; returns its version."""
    feats = saved(image_features(spark, tables, collection=collection).where("split = 'train'"), "training-features")
    return publish_model(spark, models.fit_logistic_regression(feats), registry, name)


def score_collection(
    spark: SparkSession, tables: str, registry: str, name: str = CLASSIFIER, output: str | None = None,
    collection: DataFrame | None = None,
) -> DataFrame:
    """Score every image of the collection with the model published as ``name``, training nothing.

    An unknown name is an error. ``split`` is null for images outside the requested classes. Images that
    do not decode are listed in ``<output>/undecodable``. ``collection`` may give the ``collection_features``.
    """
    model = PipelineModel.load(versions.find(spark, registry, name))
    out = output or run_folder(spark, "score_collection")
    decoded = collection_features(spark, tables) if collection is None else collection
    decoded.where("not decoded").select("item_id", "label").write.parquet(f"{out}/undecodable")
    scored = models.score_model(model, decoded.where("decoded"))
    split = inputs.split(spark, tables).select("item_id", "split")
    return scored.join(split, "item_id", "left").select(
        "item_id", "label", "split", "predicted_label", "confidence", "scores"
    )


def score_with_published_model(
    spark: SparkSession, tables: str, name: str = CLASSIFIER, registry: str | None = None
) -> DataFrame:
    """Whole scoring job: publish a classifier under ``name``, then score the whole collection by that name."""
    registry = registry or run_folder(spark, "models")
    collection = collection_features(spark, tables)
    publish_classifier(spark, tables, registry, name, collection)
    return score_collection(spark, tables, registry, name, collection=collection)


def batch_score_items(
    spark: SparkSession, tables: str, name: str = CLASSIFIER, registry: str | None = None
) -> DataFrame:
    """Score every selected item with the model published as ``name``; it is trained only if there is none yet."""
    registry = registry or run_folder(spark, "models")
    collection = collection_features(spark, tables)
    if versions.published(spark, registry, name) is None:
        publish_classifier(spark, tables, registry, name, collection)
    return score_collection(spark, tables, registry, name, collection=collection).where(F.col("split").isNotNull()).select(
        "item_id", "label", "split", "scores", "predicted_label", "confidence"
    )


def reviewed_training_items(train: DataFrame, suspects: DataFrame) -> DataFrame:
    """Training items with a ``reason`` to leave them out, or null.

    Out go ``suspects`` (by ``item_id``), and then of remaining items with equal ``content_sha256`` all but
    the smallest id.
    """
    marked = train.join(suspects.select("item_id", F.lit("persistent_error").alias("_suspect")), "item_id", "left")
    marked = saved(marked, "reviewed-items")
    flags = dedup.flag_duplicates(marked.where(F.col("_suspect").isNull()).drop("_suspect"))
    copies = flags.where(F.col("status") != "OK").select("item_id", F.lit("duplicate").alias("_copy"))
    return marked.join(copies, "item_id", "left").select(
        *train.columns, F.coalesce("_suspect", "_copy").alias("reason")
    )


def retrain_after_review(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole improvement job: clean the training set by the error analysis, retrain, compare both models.

    Images that every scored version gets wrong and repeated images leave the training set; they are written
    with their reasons to ``<output>/left_out``. The retrained model is published in ``output`` as the next
    version of ``CLASSIFIER``. Both models are measured per class on the same test items, none removed.
    """
    out = output or run_folder(spark, "retrain_after_review")
    feats = _materialised_features(spark, tables)
    suspects = errors.persistent_errors(inputs.predictions(spark, tables))
    digests = inputs.items(spark, tables).select("item_id", F.sha2("content", 256).alias("content_sha256"))
    train = feats.where("split = 'train'")
    reviewed = reviewed_training_items(train.select("item_id", "label").join(digests, "item_id"), suspects)
    reviewed = saved(reviewed.select("item_id", "label", "reason"), "reviewed-training")
    reviewed.where(F.col("reason").isNotNull()).write.parquet(versions.new_folder(f"{out}/left_out"))

    before = models.fit_logistic_regression(train)
    kept = train.join(reviewed.where(F.col("reason").isNull()).select("item_id"), "item_id", "left_semi")
    after = models.fit_logistic_regression(saved(kept, "kept-features"))
    publish_model(spark, after, out, CLASSIFIER)

    test = feats.where("split = 'test'").select("item_id", "label", "features")
    predicted = [
        models.score_model(model, test).select(
            F.lit(name).alias("model"), "item_id", F.col("label").alias("true_label"), "predicted_label"
        ) for name, model in (("before", before), ("after", after))
    ]
    predicted = saved(predicted[0].unionByName(predicted[1]), "reviewed-predictions")
    classes = inputs.classes(spark, tables)
    report = metrics.class_report(predicted, classes).groupBy("label").agg(
        F.max("support").alias("support"),
        *[F.max(F.when(F.col("model") == name, F.col("f1"))).alias(f"f1_{name}") for name in ("before", "after")],
    )
    sizes = reviewed.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_train_before"), F.count_if(F.col("reason").isNull()).alias("n_train_after")
    )
    shares = metrics.accuracy(predicted).agg(
        *[F.max(F.when(F.col("model") == name, F.col("accuracy"))).alias(f"accuracy_{name}") for name in ("before", "after")]
    )
    rows = classes.select("label").join(report, "label", "left").join(sizes, "label", "left")
    return rows.select(
        "label",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_train_before", "n_train_after", "support")],
        "f1_before", "f1_after", (F.col("f1_after") - F.col("f1_before")).alias("delta"),
        *[shares.select(name).scalar().alias(name) for name in shares.columns],
    )


def learning_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Per class and share of its training images: F1 on the same test images, to see who needs more pictures."""
    feats = _materialised_features(spark, tables)
    test = feats.where("split = 'test'")
    train = saved(dataset.seeded_shuffle(feats.where("split = 'train'"), inputs.SEED, size_col="_size"), "ranked-features")
    classes = materialize(inputs.classes(spark, tables))
    support = test.groupBy("label").agg(F.count("*").alias("support"))
    curve = []
    for share in LEARNING_SHARES:
        part = train.where(F.col("rank") <= F.ceil(F.col("_size") * F.lit(share)))
        sizes = part.groupBy("label").agg(F.count("*").alias("n_train"))
        rows = classes.select(F.lit(share).alias("share"), "label").join(sizes, "label", "left").join(support, "label", "left")
        if part.isEmpty() or test.isEmpty():
            curve.append(rows.withColumns({"f1": F.lit(None).cast("double"), "accuracy": F.lit(None).cast("double")}))
            continue
        scored = models.score_model(models.fit_logistic_regression(part), test)
        preds = saved(scored.select(F.lit("m").alias("model"), F.col("label").alias("true_label"), "predicted_label"), "curve-predictions")
        report = metrics.class_report(preds, classes).select("label", "f1")
        rows = rows.join(report, "label", "left")
        curve.append(rows.withColumn("accuracy", metrics.accuracy(preds).select("accuracy").scalar()))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "support")]
    return reduce(DataFrame.unionByName, curve).select("share", "label", *counts, "f1", "accuracy")


def cross_validate_collection(
    spark: SparkSession, tables: str, folds: int = 5, output: str | None = None
) -> DataFrame:
    """Whole review job: predict every image with a classifier that never saw it or a copy of it.

    Folds follow the bytes. The images whose own label looks least likely come first in ``review_rank``: they
    may be misfiled. Writes each fold's accuracy to ``<output>/fold_accuracy``.
    """
    out = output or run_folder(spark, "cross_validate_collection")
    digest = inputs.items(spark, tables).select("item_id", F.sha2("content", 256).alias("_digest"))
    fold = (F.conv(F.substring("_digest", 1, 8), 16, 10).cast("long") % folds).cast("int")
    feats = image_features(spark, tables).join(digest, "item_id").select("item_id", "label", "features", fold.alias("fold"))
    feats = saved(feats, "folded-features")
    parts = []
    for number in range(folds):
        inside, outside = feats.where(F.col("fold") == number), feats.where(F.col("fold") != number)
        if outside.isEmpty():
            parts.append(inside.selectExpr("item_id", "label", "fold", "null as predicted_label", "null as confidence", "0D as label_probability"))
            continue
        scored = models.score_model(models.fit_logistic_regression(outside), inside)
        own = score_or_zero(F.col("scores"), F.col("label")).alias("label_probability")
        parts.append(scored.select("item_id", "label", "fold", "predicted_label", "confidence", own))
    predicted = saved(reduce(DataFrame.unionByName, parts), "fold-predictions")
    right = F.coalesce(F.col("predicted_label") == F.col("label"), F.lit(False))
    predicted.groupBy("fold").agg(F.count("*").alias("n"), F.avg(right.cast("double")).alias("accuracy")).write.parquet(f"{out}/fold_accuracy")
    return rank_within(predicted, [], ["label_probability", "item_id"], rank_col="review_rank").select(
        "item_id", "label", "fold", "predicted_label", F.col("confidence").cast("double"), "label_probability",
        F.col("review_rank").cast("long"),
    )


def train_on_folder(spark: SparkSession, root: str, model_folder: str) -> DataFrame:
    """Fit a classifier on a folder tree of images (``<root>/<label>/<name>``) and predict its test split.

    The model is saved as ``model_folder``, which must not exist yet, so that an earlier version is never
    replaced. Score other images with it by ``score_folder``.
    """
    decoded = features.tree_features(read_image_tree(spark, root)).where("decoded").drop("decoded")
    # Decode once, and split what is left of an image: twelve numbers.
    feats = materialize(dataset.stratified_split(materialize(decoded), inputs.RATIO, inputs.SEED))
    model = models.fit_logistic_regression(feats.where("split = 'train'"))
    model.save(model_folder)
    scored = models.score_model(model, feats.where("split = 'test'"))
    return scored.select("item_id", "label", "predicted_label", "confidence")


def score_folder(spark: SparkSession, root: str, model_folder: str) -> DataFrame:
    """Scores of all images below ``root`` by a saved model; images that don't decode have null scores."""
    feats = materialize(features.tree_features(read_image_tree(spark, root)))
    columns = ["item_id", "label", "scores", "predicted_label", "confidence"]
    scored = models.score_model(PipelineModel.load(model_folder), feats.where("decoded")).select(columns)
    failed = feats.where("not decoded").select("item_id", "label")
    return scored.unionByName(failed, allowMissingColumns=True)


def language_predictions(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Held-out predictions of the two letter-count naive Bayes versions, and the class list.

    Documents are split per language (MD5 order of ``'42:<doc_id>'``, 80% train). The versions
    read the first 4 and 12 letters. Scores are rounded to six decimals before the arg-max, so
    predictions are stable across engines. Documents without a language take no part.
    """
    docs = read_table(spark, tables, "documents").filter(F.col("lang").isNotNull()).select(
        F.col("doc_id").cast("string").alias("item_id"), F.col("lang").alias("label"),
        F.substring("text", 1, max(chars for _, chars in LANGUAGE_VERSIONS)).alias("text"),
    )
    split = dataset.stratified_split(docs, inputs.RATIO, inputs.SEED, count_col="n_class_items")
    versions = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), F.lit(n).alias("chars"))
                                  for v, n in LANGUAGE_VERSIONS]))
    expanded = split.select("item_id", "label", "split", "text", versions.alias("v")).select(
        "item_id", "label", "split", F.col("v.version").alias("version"), "text", F.col("v.chars").alias("chars")
    )
    counted = expanded.withColumn(
        "features",
        F.when(F.col("chars") == LANGUAGE_VERSIONS[0][1], text.letter_counts(F.col("text"), LANGUAGE_VERSIONS[0][1]))
        .otherwise(text.letter_counts(F.col("text"), LANGUAGE_VERSIONS[1][1])),
    ).drop("text")
    # Ids, labels and 26 counts per document and version: small, and read by the fit and the
    # scoring branch, so it is computed once.
    counted = materialize(counted)
    train = counted.filter(F.col("split") == "train")
    model = models.fit_naive_bayes(train, len(text.LETTERS), by=["version"])
    test = counted.filter(F.col("split") == "test")
    scored = models.with_argmax(models.score_naive_bayes(test, model, by=["version"], decimals=6))
    preds = scored.select(F.col("version").alias("model"), "item_id", F.col("label").alias("true_label"),
                          "predicted_label")
    return preds, train.select("label").distinct()


def language_classifier_report(spark: SparkSession, tables: str) -> DataFrame:
    """Split documents by language, fit letter-count naive Bayes, report held-out metrics."""
    preds, classes = language_predictions(spark, tables)
    report = metrics.class_report(preds, classes)
    acc = metrics.accuracy(preds).select("model", "accuracy")
    return report.join(acc, "model").select(
        F.col("model").alias("version"), F.col("label").alias("lang"), "precision", "recall", "f1", "support",
        "accuracy",
    )


def language_confusions(spark: SparkSession, tables: str) -> DataFrame:
    """Every directed (true, predicted) language error pair per version, ranked by count.

    Shows which languages the short-prefix model confuses and which the longer one resolves.
    """
    preds, _ = language_predictions(spark, tables)
    pairs = errors.misclassified(preds).groupBy("model", "true_label", "predicted_label").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("model").orderBy(F.col("n").desc(), "true_label", "predicted_label")
    return pairs.select(
        F.col("model").alias("version"),
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("true_label").alias("true_lang"),
        F.col("predicted_label").alias("predicted_lang"),
        "n",
    )
