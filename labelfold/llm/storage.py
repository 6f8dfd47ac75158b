"""Saved tables of few files, and joins with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.settings import saved

# Narrow tables are written in a file for each so many rows, and a few more.
ROWS_PER_FILE = 500_000
LEAST_FILES = 8
# A table of at most this many narrow rows (ids, counts) is sent whole to every executor.
BROADCAST_ROWS = 1_000_000


def small_side(table: DataFrame) -> DataFrame:
    """Hint a broadcast of a saved narrow table when its row count is within ``BROADCAST_ROWS``."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def few_partitions(table: DataFrame, rows: int) -> DataFrame:
    """``table``, of about ``rows`` narrow rows, in no more partitions than these call for.

    ``rows`` sets the number of partitions only: a table may have any number of rows.
    """
    return table.coalesce(LEAST_FILES + rows // ROWS_PER_FILE)


def saved_compactly(table: DataFrame, name: str, rows: int) -> DataFrame:
    """``saved`` for a narrow table of about ``rows`` rows, in few files however many partitions it comes from."""
    return saved(few_partitions(table, rows), name)
