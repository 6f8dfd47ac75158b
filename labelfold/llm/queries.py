"""One function per corpus operator, from a folder of tables to its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.llm import (
    centroid_clusters,
    edit_fingerprints,
    filter_interactions,
    jaccard_join,
    nearest_vectors,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    source_mixing,
    substring_dedup,
    token_records,
)
from labelfold.settings import run_folder, saved

SHARDS = 24
QUERY_STRIDE = 20


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fit_for_training() -> Column:
    """The verdict of a ``labels`` row: good quality and not toxic."""
    return (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that others already have."""
    return substring_dedup.dedupe_substrings(_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    docs = _table(spark, tables, "documents")
    pieces = packing.token_pieces(docs, _vocabulary("word_bpe_49k.json"), end_id=1, with_ids=False)
    return packing.assign_sequences(saved(pieces, "token-pieces")).drop("piece_id")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_groups(_table(spark, tables, "documents"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents dealt into shards of near-equal size, equal texts together."""
    return sharding.assign_shards(_table(spark, tables, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_record_files(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of all documents, written to record files and read back."""
    docs = _table(spark, tables, "documents")
    folder = run_folder(spark, "token-records")
    return token_record_digests_of(docs, folder)


def token_record_digests_of(docs: DataFrame, folder: str) -> DataFrame:
    manifest = token_records.write_token_records(docs, folder, _vocabulary("byte_bpe_50k.json"), end_id=0)
    return token_records.token_record_digests(manifest)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    index = saved(nearest_vectors.encode_vectors(_table(spark, tables, "embeddings")), "vector-index")
    return nearest_vectors.search(index, F.col("id") % QUERY_STRIDE == 0, k=20)


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures, failed rules and verdict of every document."""
    ledger = quality_rules.quality_ledger(_table(spark, tables, "documents"))
    base = quality_rules.rule_bits(quality_rules.BASE_RULES)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
        quality_rules.passes().alias("kept"),
        "failed",
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is good, from its text and its site."""
    docs = _table(spark, tables, "documents")
    model = quality_classifier.fit_quality_model(docs, _table(spark, tables, "labels"), fit_for_training())
    return quality_classifier.classify_quality(docs, model)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into a mix with target source weights."""
    streams, plan = source_mixing.sized_streams(_table(spark, tables, "documents"))
    return source_mixing.words_taken(streams, source_mixing.mix(streams, plan), plan)


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each language in every order they could run in."""
    labels = _table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    failures = filter_interactions.filter_failures(_table(spark, tables, "documents")).join(labels, "doc_id", "left")
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_interactions.filter_interactions(failures, losses=losses)


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, with distances and the centroid's hash."""
    return centroid_clusters.cluster_vectors(centroid_clusters.integer_vectors(_table(spark, tables, "embeddings")))


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document, and how near it stays to that of an edited copy."""
    return edit_fingerprints.compare_with_edits(_table(spark, tables, "documents"))
