"""Readers and writers: parquet tables, file listings, prediction CSVs and summary JSON."""
