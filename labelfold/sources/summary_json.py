"""Evaluation summaries as JSON: one object per model, nulls kept, accents kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASS_METRICS = T.StructType(
    [
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("support", T.LongType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("macro_auc", T.DoubleType()),
        T.StructField("per_class", T.MapType(T.StringType(), CLASS_METRICS)),
    ]
)


def write_summary_json(summary: DataFrame, path: str) -> None:
    """Write one JSON line per model in UTF-8, writing null fields as ``null``; ``path`` must not exist yet."""
    summary.write.option("ignoreNullFields", False).json(path)


def read_summary_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read summaries with the fixed schema.

    ``multi_line`` reads indented documents, one per file; a bare ``NaN`` is accepted and read
    as a null metric.
    """
    df = (
        spark.read.schema(SUMMARY_SCHEMA)
        .option("multiLine", multi_line)
        .option("allowNonNumericNumbers", True)
        .option("mode", "FAILFAST")
        .json(path)
    )
    return df


def nan_to_null(col):
    return F.when(~F.isnan(col), col)


def summary_rows(summaries: DataFrame) -> DataFrame:
    """One metrics row per (model, class) of loaded summaries; NaN metrics become null."""
    exploded = summaries.select("model", "accuracy", "macro_auc", F.explode("per_class").alias("label", "m"))
    return exploded.select(
        "model",
        "label",
        nan_to_null(F.col("accuracy")).alias("accuracy"),
        nan_to_null(F.col("macro_auc")).alias("macro_auc"),
        nan_to_null(F.col("m.precision")).alias("precision"),
        nan_to_null(F.col("m.recall")).alias("recall"),
        nan_to_null(F.col("m.f1")).alias("f1"),
        nan_to_null(F.col("m.auc")).alias("auc"),
        F.col("m.support").alias("support"),
    )
