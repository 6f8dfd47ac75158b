"""How document filters interact: what each removes, whatever the order in which they run.

A filter that comes late removes little, because others took its documents before. So the order decides
what a filter seems to be worth. The sets of filters that have run form a lattice: an edge leads from one
set to the next by running one more filter, and every order is a path from the empty set to the full one.
Each document is measured once, into one bit for every filter it fails. From the counts of equal bits each
edge gets what its filter removes there. Counting forwards how many orders reach a set, and backwards how
many leave it, tells how many orders use an edge; that weighs the edge in the filter's Shapley value. The
steps of any single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelfold.settings import saved

SPACES = r"[\x20\x09-\x0D]+"

# The condition under which a document fails each filter that looks at its text alone.
TEXT_FILTERS: dict[str, str] = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
}
# The filter that drops texts which a document with a smaller id already has.
COPY_FILTER = "E"
FILTERS = (*TEXT_FILTERS, COPY_FILTER)


def path_counts(n_filters: int) -> tuple[list[int], list[int]]:
    """For each set of filters (a bit mask): the orders that reach it, and the orders that lead on from it."""
    full = (1 << n_filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for bit in (1 << k for k in range(n_filters)):
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << k] for k in range(n_filters) if not state >> k & 1)
    return reaching, leaving


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """Each edge as the set before, the bit of the filter that runs, and the number of orders that use it."""
    reaching, leaving = path_counts(n_filters)
    bits = [1 << k for k in range(n_filters)]
    return [
        (state, bit, reaching[state] * leaving[state | bit])
        for state in range(1 << n_filters) for bit in bits if not state & bit
    ]


def order_steps(filters: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """Every order, each step of it (from 1), and the edge that the step takes."""
    bits = {name: 1 << place for place, name in enumerate(filters)}
    steps = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, before, bits[name]))
            before |= bits[name]
    return steps


def filter_failures(
    docs: DataFrame, part: Column | str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``part`` (null: empty) and ``failed``, with one bit for each of ``FILTERS``.

    A null text is measured like an empty one. Of equal texts, that of the smallest id is no copy; rows
    that repeat this id, and rows without an id, aren't copies either.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    part = F.col(part) if isinstance(part, str) else part
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
    words = F.array_remove(F.split("text", SPACES), "")
    measured = rows.select(
        "doc_id", "part",
        F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
        F.length("text").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbol"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    failed = F.lit(0)
    for place, condition in enumerate(TEXT_FILTERS.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << place)).otherwise(F.lit(0)))
    measured = saved(measured.select("doc_id", "part", "digest", failed.alias("failed")), "filter-failures")
    # Joined by id and digest, so that a text that many documents share doesn't gather in one task.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    is_copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    copied = F.when(is_copy, F.lit(1 << FILTERS.index(COPY_FILTER))).otherwise(F.lit(0))
    return measured.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("failed").bitwiseOR(copied).alias("failed")
    )


def filter_interactions(
    failures: DataFrame, filters: Sequence[str] = FILTERS, losses: Mapping[str, Column] | None = None
) -> DataFrame:
    """What each filter removes at each step of every order, per ``part``.

    ``failures`` has ``part`` and ``failed``, one bit per filter. Returns ``part``, ``filter_order``,
    ``step`` (from 1), and as counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter but went before), ``unique_fails`` (fail no other filter), and ``shapley``, what the
    filter removes summed over all orders. For each of ``losses``, a column with its name counts the removed
    rows for which the condition holds. Parts without rows are absent. All orders are listed, so the number of
    filters should stay small.
    """
    losses = losses or {}
    counts = failures.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(condition).alias(f"n_{name}") for name, condition in losses.items()]
    )
    edges = F.explode(F.array(*[
        F.struct(F.lit(before).alias("before"), F.lit(bit).alias("bit"), F.lit(orders).alias("orders"))
        for before, bit, orders in lattice_edges(len(filters))
    ]))
    fails, before, bit = F.col("failed"), F.col("before"), F.col("bit")
    arrives = fails.bitwiseAND(before) == 0
    fails_here = fails.bitwiseAND(bit) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(F.lit(0)))

    removals = counts.select("*", edges.alias("edge")).select("*", "edge.*").groupBy("part", "before", "bit", "orders").agg(
        total(arrives & ~fails_here).alias("kept"),
        total(arrives & fails_here).alias("removed"),
        total(~arrives & fails_here).alias("redundant"),
        total(fails == bit).alias("unique_fails"),
        *[total(arrives & fails_here, f"n_{name}").alias(name) for name in losses],
    )
    removals = saved(removals, "filter-removals")
    shapley = removals.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = failures.sparkSession.createDataFrame(
        order_steps(filters), "filter_order string, step int, before int, bit int"
    )
    # One row for each step of each order: their number depends on the filters alone.
    return removals.join(shapley, ["part", "bit"]).join(F.broadcast(steps), ["before", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    )
