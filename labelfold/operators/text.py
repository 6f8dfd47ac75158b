"""Letter-count features of texts, for the language-identification slice."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = string.ascii_lowercase


def letter_counts(text: Column, prefix_chars: int) -> Column:
    """Counts of ``a``-``z`` in the lower-cased first ``prefix_chars`` characters (26 doubles).

    A null text counts as empty. Each count is a length difference after removing one letter,
    which stays a JVM expression.
    """
    head = F.lower(F.substring(F.coalesce(text, F.lit("")), 1, prefix_chars))
    return F.array(*[(F.length(head) - F.length(F.replace(head, F.lit(ch), F.lit("")))).cast("double")
                     for ch in LETTERS])
