"""Scoring calls to predictions: validation, retries, arg-max and coverage.

Raw calls carry ``array<struct<tag_name, probability>>``. Each (model, path) keeps one call:
the latest successful one, else the latest call. Copies of a call (same ``response_id``) are
identical rows, so they change neither the chosen call nor the distinct attempt count, and no
separate de-duplication shuffle is needed: one aggregation keyed on (model, path) does it all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelfold.functions.columns import score_or_zero, strip_prefix, top_entry
from labelfold.functions.sizing import broadcast_if_small
from labelfold.operators.ordering import running_totals
from labelfold.settings import materialize

# Status values of a cleaned scoring outcome.
VALID, INVALID, FAILED = "valid", "invalid", "failed"

# Reasons for an invalid score vector, in the order they are tested.
INVALID_REASONS = ("empty", "bad_probability", "repeated_tag")


def invalid_reason(predictions: Column) -> Column:
    """First reason a score vector is unusable, or null when it is valid."""
    bad_probability = F.exists(
        predictions, lambda p: p["probability"].isNull() | F.isnan(p["probability"])
    )
    tags = F.transform(predictions, lambda p: p["tag_name"])
    repeated = F.size(F.array_distinct(tags)) < F.size(predictions)
    return (
        F.when(predictions.isNull() | (F.size(predictions) == 0), F.lit("empty"))
        .when(bad_probability, F.lit("bad_probability"))
        .when(repeated, F.lit("repeated_tag"))
    )


def choose_calls(responses: DataFrame, deduplicated: bool = False, payload: str = "predictions") -> DataFrame:
    """Per (model, path): the latest successful call, the latest call and the distinct attempts.

    ``payload`` is what is kept of a successful call next to its id; of the latest call, only id and error are.
    Plain aggregates (``max_by``, ``count``) so the same step runs on a batch or, after a ``dropDuplicates`` on
    ``response_id`` (``deduplicated``), as a streaming aggregation.
    """
    ok = F.col("error").isNull()
    key = F.struct("requested_at", "response_id")
    return responses.groupBy("model", "path").agg(
        F.max_by(F.when(ok, F.struct("response_id", payload)), F.when(ok, key)).alias("_success"),
        F.max_by(F.struct("response_id", "error"), key).alias("_latest"),
        (F.count(F.lit(1)) if deduplicated else F.count_distinct("response_id")).alias("attempts"),
    )


def _status(failed: Column, reason: Column) -> Column:
    return F.when(failed, F.lit(FAILED)).when(reason.isNotNull(), F.lit(INVALID)).otherwise(F.lit(VALID))


def call_statuses(responses: DataFrame) -> DataFrame:
    """``clean_scorer_responses`` without the scores: ``model``, ``path``, ``attempts``, ``status`` and ``error``.

    Score vectors are judged where they are read and not shuffled.
    """
    judged = responses.withColumn("_reason", invalid_reason(F.col("predictions")))
    chosen = choose_calls(judged, payload="_reason")
    failed, reason = F.col("_success").isNull(), F.col("_success._reason")
    return chosen.select(
        "model", "path", F.col("attempts").cast("long").alias("attempts"), _status(failed, reason).alias("status"),
        F.when(failed, F.col("_latest.error")).otherwise(reason).alias("error"),
    )


def outcome(chosen: DataFrame, root: str) -> DataFrame:
    """Status, reason and score map of the used call of each (model, path) from ``choose_calls``."""
    predictions = F.col("_success.predictions")
    reason = invalid_reason(predictions)
    failed = F.col("_success").isNull()
    status = _status(failed, reason)
    return chosen.select(
        "model",
        "path",
        strip_prefix(F.col("path"), root).alias("item_id"),
        F.when(failed, F.col("_latest.response_id")).otherwise(F.col("_success.response_id")).alias("response_id"),
        F.col("attempts").cast("long").alias("attempts"),
        status.alias("status"),
        F.when(failed, F.col("_latest.error")).otherwise(reason).alias("error"),
        F.when(
            ~failed & reason.isNull(),
            F.map_from_entries(
                F.transform(predictions, lambda p: F.struct(p["tag_name"], p["probability"]))
            ),
        ).alias("scores"),
    )


def clean_scorer_responses(responses: DataFrame, root: str) -> DataFrame:
    """One outcome per (model, path): status ``valid``, ``invalid`` or ``failed``, with reason.

    ``root`` is the listing root stripped from ``path`` to form ``item_id``. ``attempts`` counts
    distinct calls; ``scores`` maps each tag exactly as sent (trailing spaces kept) to its
    probability, for valid outcomes only.
    """
    return outcome(choose_calls(responses), root)


def with_top_prediction(df: DataFrame, scores_col: str = "scores") -> DataFrame:
    """Add ``predicted_label`` and ``confidence``: the arg-max over all tags of the map.

    Ties go to the smallest tag in binary order. Tags outside any class list take part.
    """
    best = top_entry(F.col(scores_col))
    return df.withColumns({"predicted_label": best["tag"], "confidence": -best["neg_score"]})


def top_prediction(clean: DataFrame, split: DataFrame) -> DataFrame:
    """Valid outcomes of split items as predictions, with the item's true label and split.

    Outcomes for paths that are not split items are dropped by the inner join on ``path``.
    """
    valid = clean.filter(F.col("status") == VALID).select("model", "path", "scores")
    items = split.select("path", "item_id", F.col("label").alias("true_label"), "split")
    joined = valid.join(items, "path")
    return with_top_prediction(joined).select(
        "model", "item_id", "true_label", "split", "predicted_label", "confidence", "scores"
    )


def test_predictions(predictions: DataFrame) -> DataFrame:
    """The rows of ``top_prediction`` for the held-out split, which every metric reads."""
    return predictions.filter(F.col("split") == "test")


def scoring_coverage(clean: DataFrame, split: DataFrame) -> DataFrame:
    """Per model and class: test items attempted, scored validly, failed and invalid."""
    tests = split.filter(F.col("split") == "test").select("path", F.col("label").alias("true_label"))
    joined = clean.select("model", "path", "status").join(tests, "path")
    return joined.groupBy("model", "true_label").agg(
        F.count(F.lit(1)).alias("n_attempted"),
        F.count_if(F.col("status") == VALID).alias("n_scored"),
        F.count_if(F.col("status") == FAILED).alias("n_failed"),
        F.count_if(F.col("status") == INVALID).alias("n_invalid"),
    )


def missing_scores(statuses: DataFrame, split: DataFrame, versions: DataFrame) -> DataFrame:
    """Test items that a published version has no valid score for, with the reason and the last error.

    ``statuses`` comes from ``call_statuses``. Each test item is listed once for each published version, of
    which there are few, and matched with that version's calls for its path.
    """
    published = versions.where(F.col("published_name").isNotNull())
    callable_versions = published.agg(F.collect_list(F.struct("model", "published_name"))).scalar()
    tests = split.where(F.col("split") == "test").select("item_id", "label", "path")
    wanted = tests.select("*", F.explode(callable_versions).alias("v")).select("v.*", "item_id", "label", "path")
    found = wanted.join(statuses, ["model", "path"], "left")
    never = F.col("status").isNull()
    return found.where(never | (F.col("status") != VALID)).select(
        "model", "published_name", "item_id", "label", "path",
        F.when(never, "never_sent").otherwise(F.col("status")).alias("reason"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("error").alias("last_error"),
    )


def retry_latency(responses: DataFrame) -> DataFrame:
    """Per model and error: failed calls, those that a later call made good, and how long that took.

    A failed call is made good by the first successful call for the same model and path that was requested
    after it. Successes are numbered in time order, so that each failure finds its own by number. Median and
    90th percentile are the smallest waits that so many of the recovered calls don't exceed. Neither an image
    called very often nor an error with very many calls has to fit one task.
    """
    calls = responses.dropDuplicates(["response_id"]).select(
        "response_id", "model", "path", "error", F.unix_micros("requested_at").alias("at"),
        F.col("error").isNull().cast("int").alias("ok"),
    )
    # Successes come first among calls of the same moment, since only later ones count.
    ordered = running_totals(calls, ["model", "path"], ["at", F.desc("ok"), "response_id"], sum_cols=("ok",))
    successes = ordered.where("ok = 1").select("model", "path", F.col("cum_ok").alias("next"), F.col("at").alias("made_good"))
    failures = ordered.where("ok = 0").withColumn("next", F.col("cum_ok") + 1)
    waits = failures.join(successes, ["model", "path", "next"], "left").groupBy(
        "model", "error", (F.col("made_good") - F.col("at")).alias("wait")
    ).agg(F.count(F.lit(1)).alias("n"))
    waits = materialize(waits)
    recovered = waits.where(F.col("wait").isNotNull())
    totals = waits.groupBy("model", "error").agg(
        F.sum("n").alias("n_calls"), F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("n_recovered")
    )
    ranked = running_totals(recovered, ["model", "error"], ["wait"], sum_cols=("n",)).join(totals, ["model", "error"])

    def seconds(wait: Column) -> Column:
        return wait / F.lit(1_000_000.0)

    described = ranked.groupBy("model", "error").agg(
        seconds(F.min("wait")).alias("min_wait_s"),
        seconds(F.min(F.when(2 * F.col("cum_n") >= F.col("n_recovered"), F.col("wait")))).alias("median_wait_s"),
        seconds(F.min(F.when(10 * F.col("cum_n") >= 9 * F.col("n_recovered"), F.col("wait")))).alias("p90_wait_s"),
        seconds(F.max("wait")).alias("max_wait_s"),
    )
    return totals.join(described, ["model", "error"], "left")


def failed_scoring_report(responses: DataFrame) -> DataFrame:
    """Failed calls per model and error, and how many of their images a later call scored.

    A path counts as recovered for an error when the model has a successful call for it that
    was requested after one of that path's calls failing with this error.
    """
    last_success = (
        responses.filter(F.col("error").isNull())
        .groupBy("model", "path")
        .agg(F.max("requested_at").alias("_last_success"))
    )
    per_path = (
        responses.filter(F.col("error").isNotNull())
        .groupBy("model", "error", "path")
        .agg(F.count_distinct("response_id").alias("_calls"), F.min("requested_at").alias("_first_failure"))
    )
    joined = per_path.join(last_success, ["model", "path"], "left")
    return joined.groupBy("model", "error").agg(
        F.sum("_calls").cast("long").alias("n_calls"),
        F.count(F.lit(1)).alias("n_paths"),
        F.count_if(F.col("_last_success") > F.col("_first_failure")).alias("n_recovered"),
    )


def stale_scoring_calls(responses: DataFrame, versions: DataFrame) -> DataFrame:
    """Per model: calls, and calls requested before that version finished training.

    A call made before ``trained_at`` cannot have been answered by that version, so its scores
    should not count for it. Models missing from ``versions`` are reported with
    ``known_version`` false. Copies of a call count once. The version table is joined by
    broadcast when provably small.
    """
    trained = broadcast_if_small(versions.select("model", "trained_at"))
    calls = responses.select("response_id", "model", "path", "requested_at").join(trained, "model", "left")
    early = F.col("requested_at") < F.col("trained_at")
    per_path = calls.groupBy("model", "trained_at", "path").agg(
        F.count_distinct("response_id").alias("_calls"),
        F.count_distinct(F.when(early, F.col("response_id"))).alias("_early"),
        F.min("requested_at").alias("_first"),
    )
    known = versions.select("model").withColumn("_known", F.lit(True))
    out = per_path.groupBy("model", "trained_at").agg(
        F.sum("_calls").cast("long").alias("n_calls"),
        F.sum("_early").cast("long").alias("n_before_training"),
        F.count_if(F.col("_early") > 0).alias("n_paths_before_training"),
        F.min("_first").alias("first_requested_at"),
    )
    return out.join(broadcast_if_small(known), "model", "left").select(
        "model",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_version"),
        "trained_at",
        "n_calls",
        "n_before_training",
        "n_paths_before_training",
        "first_requested_at",
    )


def densify_scores(predictions: DataFrame, labels: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Wide layout: the ``keep`` columns, then one ``prob_<label>`` column per class (0.0 if absent).

    ``labels`` is the class list in class order; it is small metadata, not data.
    """
    probs = [score_or_zero(F.col("scores"), F.lit(label)).alias(f"prob_{label}") for label in labels]
    return predictions.select(*keep, *probs)
