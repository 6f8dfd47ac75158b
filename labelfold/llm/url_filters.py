"""URL block lists that change over time, applied to captures as of the moment they were fetched.

A list is a dated log: on some day a pattern was listed, on a later day it may have been taken off.
The log becomes validity intervals, and each capture meets the entry of a pattern that was in force
when it was fetched. A pattern is a host, which covers its subdomains, or a host and a path prefix of
whole segments, such as ``example.org/forum``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelfold.llm.storage import small_side
from labelfold.settings import saved

_URL = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)(?::[0-9]*)?(/[^?#]*)?"


def url_host(url: Column) -> Column:
    """Lower-case host without a final dot; empty when the text is no absolute URL."""
    return F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))


def url_patterns(url: Column, path_depth: int) -> Column:
    """All patterns that cover ``url``: its host and parent domains, each with up to ``path_depth`` segments."""
    labels = F.split(url_host(url), r"\.")
    segments = F.slice(F.filter(F.split(F.regexp_extract(url, _URL, 2), "/"), lambda s: s != ""), 1, max(path_depth, 1))
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat_ws(".", F.slice(labels, k, F.size(labels)))
    )
    if not path_depth:
        return hosts
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(segments)),
        lambda k: F.when(k > 0, F.concat(F.lit("/"), F.concat_ws("/", F.slice(segments, 1, k)))).otherwise(F.lit("")),
    )
    return F.flatten(F.transform(hosts, lambda host: F.transform(prefixes, lambda path: F.concat(host, path))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn a log of ``list_name``, ``pattern``, ``listed`` and ``changed_at`` into intervals in force.

    Returns ``list_name``, ``pattern``, ``valid_from`` and ``valid_to`` (exclusive; null: still in
    force). Of several entries with one time, listing wins. Entries that lack a pattern, time or
    state are ignored, and repeated listings simply continue the interval.
    """
    log = (
        entries.where("pattern is not null and changed_at is not null and listed is not null")
        .withColumn("_host", F.substring_index("pattern", "/", 1))
        .withColumn("pattern", F.rtrim(F.concat(F.lower("_host"), F.expr("substr(pattern, length(_host) + 1)")), F.lit("/")))
        .groupBy("list_name", "pattern", "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    changes = log.withColumn("_before", F.lag("listed").over(history)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("listed"))
    )
    return (
        changes.withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(
    captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """Add to every capture the entry that covered it when it was fetched.

    New columns: ``blocked``; ``matched_pattern``, ``matched_list`` and ``listed_since``, from the longest
    pattern in force (ties: smaller list name, then earlier start), null when none was; and
    ``n_matches``. Captures without a URL or time, and texts that are no absolute URL, match nothing.
    """
    intervals = saved(validity_intervals(entries), "url-intervals")
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    urls = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_time"))
    keyed = urls.where((url_host(F.col("_url")) != "") & F.col("_time").isNotNull()).withColumn(
        "_pattern", F.explode(url_patterns(F.col("_url"), depth - 1))
    )
    in_force = (F.col("_time") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to"))
    )
    best = F.min(
        F.struct(
            (-F.length("pattern")).alias("length"),
            F.col("list_name"),
            F.col("valid_from"),
            F.col("pattern"),
        )
    )
    hits = (
        keyed.join(small_side(intervals), (F.col("_pattern") == F.col("pattern")) & in_force)
        .groupBy("_url", "_time")
        .agg(best.alias("_best"), F.countDistinct("list_name", "pattern").alias("_matches"))
    )
    hits = saved(hits, "url-hits")
    joined = captures.join(
        small_side(hits), (captures[url_col] == hits["_url"]) & (captures[time_col] == hits["_time"]), "left"
    )
    return joined.select(
        *[captures[c] for c in captures.columns],
        hits["_best"].isNotNull().alias("blocked"),
        hits["_best"]["pattern"].alias("matched_pattern"),
        hits["_best"]["list_name"].alias("matched_list"),
        hits["_best"]["valid_from"].alias("listed_since"),
        F.coalesce(hits["_matches"], F.lit(0)).cast("long").alias("n_matches"),
    )
