"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables)``, where ``tables`` is the folder of tables that hold labels, and
returns a DataFrame. All stages but the last return documents with the columns they came with.

The stages hand documents to Python workers in batches of at most ``BATCH_DOCUMENTS`` and about
``BATCH_BYTES``, set on the session: with Spark's defaults, batches of long documents take much of an
executor's memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.llm import jaccard_join, packing, quality_classifier, source_mixing, substring_dedup
from labelfold.llm.queries import fit_for_training
from labelfold.settings import run_folder

BATCH_DOCUMENTS = 1000
BATCH_BYTES = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    _bound_batches(spark)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.fit_quality_model(docs, labels, fit_for_training()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _bound_batches(spark)
    return jaccard_join.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages out of texts that an earlier document already has."""
    _bound_batches(spark)
    clean = substring_dedup.dedupe_substrings(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take from each source as many words as its target weight asks for."""
    _bound_batches(spark)
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    _bound_batches(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The workers also hold what earlier stages left, so they remember fewer words here.
    return packing.pack_documents(docs, vocabulary, end_id=1, remembered=100_000)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
