"""Training and scoring classifiers on feature arrays: naive Bayes and logistic regression.

Naive Bayes is a plain distributed ``groupBy`` sum, so it can be checked in SQL; logistic
regression and the parameter search use MLlib. Only model parameters (K x d numbers) and the
class list reach the driver. Scoring runs in the executors: naive Bayes through a broadcast of
its parameter rows and higher-order functions, MLlib models through ``transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelfold.functions.columns import top_entry
from labelfold.functions.sizing import broadcast_if_small


def _dot(values: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(values, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)


def fit_naive_bayes(train: DataFrame, dims: int, label_col: str = "label", features_col: str = "features",
                    by: Sequence[str] = ()) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing, one parameter row per class.

    ``log_prior = ln((n_c + 1) / (n + K))`` and ``log_theta[j] = ln((S_cj + 1) / (S_c + d))``,
    where ``S_cj`` sums feature ``j`` over the class's rows. ``by`` fits one model per group.
    """
    sums = train.groupBy(*by, label_col).agg(
        F.count(F.lit(1)).alias("n_train"),
        *[F.sum(F.col(features_col)[j]).alias(f"_s{j}") for j in range(dims)],
    )
    if by:
        totals = sums.groupBy(*by).agg(F.sum("n_train").alias("_n"), F.count(F.lit(1)).alias("_k"))
        joined = sums.join(totals, list(by))
    else:
        joined = sums.withColumns(
            {"_n": sums.agg(F.sum("n_train")).scalar(), "_k": sums.agg(F.count(F.lit(1))).scalar()}
        )
    s_c = sum((F.col(f"_s{j}") for j in range(dims)), F.lit(0.0))
    return joined.select(
        *by,
        F.col(label_col).alias("label"),
        "n_train",
        F.log((F.col("n_train") + 1.0) / (F.col("_n") + F.col("_k"))).alias("log_prior"),
        F.array(*[F.log((F.col(f"_s{j}") + 1.0) / (s_c + float(dims))) for j in range(dims)]).alias("log_theta"),
    )


def score_naive_bayes(rows: DataFrame, model: DataFrame, features_col: str = "features",
                      by: Sequence[str] = (), decimals: int | None = None) -> DataFrame:
    """Class probabilities (softmax of the log joint) as a ``scores`` map, per row.

    The model's rows are gathered into one array per ``by`` group and broadcast (K rows per
    group, size-checked), so scoring adds no shuffle of the scored rows.
    """
    packed = model.groupBy(*by).agg(
        F.collect_list(F.struct("label", "log_prior", "log_theta")).alias("_classes")
    )
    if by:
        joined = rows.join(broadcast_if_small(packed), list(by))
    else:
        joined = rows.withColumn("_classes", packed.select("_classes").scalar())
    joint = F.transform(
        F.col("_classes"),
        lambda c: F.struct(c["label"].alias("k"), (c["log_prior"] + _dot(F.col(features_col), c["log_theta"])).alias("v")),
    )
    scored = joined.withColumn("_joint", joint).withColumn(
        "_max", F.array_max(F.transform("_joint", lambda e: e["v"]))
    )
    scored = scored.withColumn(
        "_den", F.aggregate(F.col("_joint"), F.lit(0.0), lambda a, e: a + F.exp(e["v"] - F.col("_max")))
    )

    def value(e: Column) -> Column:
        p = F.exp(e["v"] - F.col("_max")) / F.col("_den")
        return F.round(p, decimals) if decimals is not None else p

    entries = F.transform("_joint", lambda e: F.struct(e["k"], value(e)))
    return scored.withColumn("scores", F.map_from_entries(entries)).drop("_classes", "_joint", "_max", "_den")


def score_with_predictor(rows: DataFrame, predict, labels: Sequence[str], features_col: str = "features") -> DataFrame:
    """Score rows with a caller's own model, in Arrow batches inside the tasks.

    ``predict`` takes a 2-D NumPy array of features (one row per item) and returns a 2-D array
    of class probabilities in the order of ``labels``. Adds a ``scores`` map, the arg-max
    ``predicted_label`` and ``confidence``.
    """
    schema = T.StructType(
        [f for f in rows.schema.fields] + [T.StructField("_probs", T.ArrayType(T.DoubleType()))]
    )

    def run(batches):
        for batch in batches:
            matrix = np.array([np.asarray(v, dtype=float) for v in batch[features_col]]).reshape(len(batch), -1)
            probs = np.asarray(predict(matrix), dtype=float) if len(batch) else np.zeros((0, len(labels)))
            out = batch.copy()
            out["_probs"] = pd.Series([list(p) for p in probs], index=batch.index, dtype=object)
            yield out

    scored = rows.mapInPandas(run, schema)
    keys = F.array(*[F.lit(x) for x in labels])
    return with_argmax(scored.withColumn("scores", F.map_from_arrays(keys, F.col("_probs"))).drop("_probs"))


def with_argmax(df: DataFrame, scores_col: str = "scores") -> DataFrame:
    """Add ``predicted_label`` and ``confidence`` from a score map (ties to the smallest label)."""
    best = top_entry(F.col(scores_col))
    return df.withColumns({"predicted_label": best["tag"], "confidence": -best["neg_score"]})


def _vectors(df: DataFrame, features_col: str) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(features_col)))


def logistic_pipeline(reg_param: float = 0.0, max_iter: int = 200, label_col: str = "label") -> Pipeline:
    """Label indexing (alphabetical) followed by multinomial logistic regression."""
    indexer = StringIndexer(inputCol=label_col, outputCol="_label_idx", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label_idx", family="multinomial",
                            regParam=reg_param, maxIter=max_iter, standardization=True)
    return Pipeline(stages=[indexer, lr])


def fit_logistic_regression(train: DataFrame, features_col: str = "features", reg_param: float = 0.0,
                            max_iter: int = 200) -> PipelineModel:
    """Fit multinomial logistic regression on a feature-array column; labels stay strings."""
    return logistic_pipeline(reg_param, max_iter).fit(_vectors(train, features_col))


def model_labels(model: PipelineModel) -> list[str]:
    """The class labels of a fitted pipeline, in index order (small metadata)."""
    return list(model.stages[0].labelsArray[0])


def score_model(model: PipelineModel, rows: DataFrame, features_col: str = "features") -> DataFrame:
    """Score rows with a fitted pipeline: a ``scores`` map, ``predicted_label`` and ``confidence``."""
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    scored = model.stages[-1].transform(_vectors(rows, features_col))
    out = scored.withColumn("scores", F.map_from_arrays(labels, vector_to_array(F.col("probability"))))
    out = out.drop("_vec", "rawPrediction", "probability", "prediction")
    return with_argmax(out)


def search_logistic_regression(train: DataFrame, reg_params: Sequence[float], folds: int = 3,
                               features_col: str = "features", seed_col: str = "item_id",
                               max_iter: int = 100):
    """Choose ``regParam`` by cross-validated accuracy on folds of the training rows only.

    Folds come from a hash of ``seed_col``, so they are reproducible and independent of
    partitioning. Returns the refit best pipeline and a DataFrame of settings with their mean
    validation accuracy.
    """
    data = _vectors(train, features_col).withColumn(
        "_fold", F.pmod(F.xxhash64(F.col(seed_col)), F.lit(folds)).cast("int")
    )
    indexer = StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="alphabetAsc").fit(data)
    indexed = indexer.transform(data)
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label_idx", family="multinomial",
                            maxIter=max_iter, standardization=True)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="_label_idx", metricName="accuracy")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, foldCol="_fold")
    fitted = cv.fit(indexed)
    spark = train.sparkSession
    settings = spark.createDataFrame(
        [(float(p[lr.regParam]), float(m)) for p, m in zip(grid, fitted.avgMetrics)],
        "reg_param double, validation_accuracy double",
    )
    best = PipelineModel(stages=[indexer, fitted.bestModel])
    return best, settings

