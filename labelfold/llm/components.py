"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.llm.storage import few_partitions, saved_compactly, small_side
from labelfold.settings import saved


def _lowest(links: DataFrame, rows: int) -> DataFrame:
    """Smallest right end of each left end."""
    lowest = links.groupBy("a").agg(F.min("b").alias("lowest")).withColumnRenamed("a", "of")
    return small_side(saved_compactly(lowest, "lowest-neighbours", rows))


def _all_on_roots(links: DataFrame, rows: int) -> bool:
    """Whether every left end has one link, to a node that is no left end itself."""
    ends = F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )
    roles = links.select(F.inline(ends)).groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return few_partitions(roles.where("roles > 1"), rows).count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` but the roots.

    ``links`` has the columns ``a`` and ``b``. Each turn ties the neighbours of every node to the smallest
    of them (first the larger neighbours, then the smaller ones), until all hang on their root. That takes
    a number of turns that grows with the logarithm of the component's size. Links of a node to itself
    and repeated links change nothing.
    """
    current = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    rows = current.count()
    while not _all_on_roots(current, rows):
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = F.least("a", "lowest")
        larger = both.join(_lowest(both, rows), F.col("a") == F.col("of")).where("b > a").select(
            F.col("b").alias("a"), lowest.alias("b")
        )
        larger = saved_compactly(larger.distinct(), "links", rows)
        tied = larger.join(_lowest(larger, rows), F.col("a") == F.col("of"))
        current = saved_compactly(
            tied.select(F.col("b").alias("a"), F.col("lowest").alias("b"))
            .where("a <> b")
            .unionAll(tied.select("a", F.col("lowest").alias("b")))
            .distinct(),
            "links",
            rows,
        )
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
