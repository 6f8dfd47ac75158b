"""Structured Streaming jobs: ingest, duplicate flags, upload counts, monitoring and upserts.

Each job reads an arriving folder of parquet files, keeps its progress and state in a
checkpoint folder, and writes through an exactly-once file sink or an idempotent batch-keyed
upsert log, so a stop and restart neither loses nor repeats rows.
"""
