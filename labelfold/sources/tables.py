"""Parquet tables of a data folder, one file or folder per table name.

The input tables of the workflow have declared schemas, so reading them starts no
schema-inference job and a changed column type fails loudly instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the workflow's input tables (DDL), by table name.
SCHEMAS = {
    "class_catalog": "label string, display_name string, in_scope boolean",
    "model_versions": (
        "model string, project string, training_type string, budget_hours int, trained_at timestamp, "
        "published_name string, base_model string"
    ),
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    "upload_results": (
        "upload_id bigint, batch_id bigint, project string, path string, tag_name string, status string, "
        "uploaded_at timestamp"
    ),
    "scorer_responses": (
        "response_id bigint, model string, path string, requested_at timestamp, received_at timestamp, "
        "predictions array<struct<tag_name: string, probability: double>>, error string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Reads are lazy: Catalyst prunes unused columns (the image bytes above all) and pushes
    filters into the parquet scan. Tables without a declared schema are inferred.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
