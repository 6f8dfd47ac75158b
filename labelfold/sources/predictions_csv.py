"""Wide prediction CSVs: ``image, true_label, predicted_label, confidence, prob_<label>...``.

One folder per model (``model=<name>``), each with a header line. Labels are kept exactly, outer spaces and
case included, in the values and in the header. So reading takes values by their position, with an explicit
type each, and folds the ``prob_`` columns back into a score map.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelfold.operators.scoring import densify_scores

PREFIX = "prob_"
LEADING = ("image", "true_label", "predicted_label", "confidence")
# Spark trims outer spaces by default, and escapes quotes in a way that few other readers know.
_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


@contextmanager
def _case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Let column names differ by case alone."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def write_predictions_csv(predictions: DataFrame, labels: Sequence[str], path: str) -> None:
    """Write test predictions in the wide layout, one folder per model; ``path`` must not exist yet.

    ``image`` holds the item id, which is unique even when file names repeat across classes.
    """
    with _case_sensitive(predictions.sparkSession):
        wide = densify_scores(predictions.withColumn("image", F.col("item_id")), labels, ["model", *LEADING])
        wide.write.partitionBy("model").options(header=True, **_EXACT).csv(path)


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reload wide prediction CSVs into ``model, image, true_label, predicted_label, confidence, scores``.

    The class list comes from the first header line. An empty field reads as null.
    """
    header = spark.read.options(header=False, inferSchema=False, **_EXACT).csv(path).drop("model").first()
    labels = [name[len(PREFIX):] for name in header[len(LEADING):]] if header else []
    fields = [T.StructField(name, T.StringType()) for name in LEADING[:3]] + [T.StructField("confidence", T.DoubleType())]
    fields += [T.StructField(f"score_{place}", T.DoubleType()) for place in range(len(labels))]
    fields.append(T.StructField("model", T.StringType()))
    rows = spark.read.schema(T.StructType(fields)).options(header=True, enforceSchema=True, **_EXACT).csv(path)
    scores = F.map_from_arrays(
        F.array(*[F.lit(label) for label in labels]), F.array(*[F.col(f"score_{place}") for place in range(len(labels))])
    )
    return rows.select("model", *LEADING, scores.alias("scores"))
