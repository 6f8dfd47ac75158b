"""Reusable column expressions. All are JVM built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is zero (undefined metrics read 0)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def display_or_label(display: Column, label: Column) -> Column:
    """Display name with the raw label as the fallback."""
    return F.coalesce(display, label)


def strip_prefix(path: Column, prefix: str) -> Column:
    """``path`` without a leading ``prefix``; unchanged when it does not start with it."""
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def seeded_order_key(seed: int, item_id: Column) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<item_id>'``: a reproducible, partition-independent order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), item_id))


def top_entry(scores: Column) -> Column:
    """Arg-max of a score map as ``struct(neg_score, tag)``: highest score, ties to the smallest tag.

    ``array_min`` over ``(-score, tag)`` picks the highest score and, among equal scores, the
    smallest tag in binary order. The caller rejects NaN and null scores beforehand.
    """
    return F.array_min(
        F.transform(
            F.map_entries(scores),
            lambda e: F.struct((-e["value"]).alias("neg_score"), e["key"].alias("tag")),
        )
    )


def score_or_zero(scores: Column, label: Column) -> Column:
    """The score for exactly ``label`` in the map, 0.0 when the tag is absent."""
    return F.coalesce(F.try_element_at(scores, label), F.lit(0.0))
