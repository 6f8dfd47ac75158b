"""Document quality from text evidence and from the record of the site a document comes from.

The text evidence is a naive Bayes log-odds over the words and the shape of a document (symbols,
repetition, word length), fitted on a bounded sample of labelled documents; features that do not
clearly tell the classes apart weigh nothing. Averaged over all documents of a host, and of a path
within it, the same evidence tells how good the site is. Both levels are empirical Bayes estimates: a
path is shrunk toward its host and a host toward the whole corpus, more so the fewer documents it has
and the less the sites differ. The site's estimate then replaces the general prior in each document's
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelfold.llm.storage import small_side
from labelfold.settings import saved
from labelfold.llm.text_arrays import TextSlice, text_slices, word_spans, span_hashes

# Fitting uses at most this many labelled documents, chosen by a hash of their ids.
MAX_TRAINING_DOCUMENTS = 20_000
WORD_FEATURES = 1 << 18
_BINS = 16
_SHAPES = 4
N_FEATURES = WORD_FEATURES + _SHAPES * _BINS
# A feature counts when its log-odds are at least this many standard errors from zero.
MIN_DEVIATIONS = 6.0
KEEP_PROBABILITY = 0.5
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:!?'\"()-"]] = True


def _features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every word and shape feature of a slice (words may repeat)."""
    starts, ends, firsts = word_spans(part)
    # Words count without the case and the punctuation at their end.
    last = part.data[ends - 1] if len(ends) else part.data[:0]
    trimmed = ends - ((~_IS_LETTER[last]) & (ends - starts > 1))
    words = span_hashes(part.data, starts, trimmed, fold_case=True)
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(part.rows), counts)
    some = np.maximum(counts, 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values, minlength=part.rows) / some

    marks = np.concatenate([[0], np.cumsum(_IS_MARK[part.data], dtype=np.int64)])
    same_as_last = np.zeros(len(words))
    same_as_last[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    later = np.zeros(len(words))
    eighth = 8
    if len(words) > eighth:
        order = np.lexsort((np.arange(len(words)), words, owner))
        near = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        later[order[1:][near & (np.diff(order) <= 4 * eighth)]] = 1
    shapes = [
        (marks[part.ends[1:]] - marks[part.ends[:-1]]) / some * 8,
        per_text(same_as_last) * 15,
        per_text(later) * 15,
        per_text((ends - starts).astype(float)) / 2,
    ]
    numbers = np.arange(part.rows)
    bins = [WORD_FEATURES + k * _BINS + np.minimum(np.ceil(x), _BINS - 1).astype(np.int64) for k, x in enumerate(shapes)]
    features = (words % np.uint64(WORD_FEATURES)).astype(np.int64)
    return np.concatenate([owner, *[numbers] * _SHAPES]), np.concatenate([features, *bins])


def _distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(owner * N_FEATURES + feature)
    return both // N_FEATURES, both % N_FEATURES


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of each feature for good documents, and the share of good ones (smoothed)."""

    weights: np.ndarray
    good_share: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    good: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit the text evidence on up to ``max_documents`` labelled documents.

    ``good`` is a condition on ``labels``; a document with several labels is good when all say so,
    and labels without a verdict are left out. Without labelled documents every weight is zero.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), good.alias("_good"))
        .where("_id is not null and _good is not null")
        .groupBy("_id")
        .agg(F.min("_good").alias("_good"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_documents)
    )
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", "_good")

    def count(batches):
        counts = np.zeros((2, N_FEATURES), dtype=np.int64)
        totals = np.zeros(2, dtype=np.int64)
        for batch in batches:
            kinds = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in text_slices(batch.column(0)):
                owner, feature = _distinct(*_features(part))
                kind = kinds[part.first : part.first + part.rows]
                np.add.at(counts, (kind[owner], feature), 1)
                totals += np.bincount(kind, minlength=2)
        met = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(met, -1)), pa.array(np.append(counts[0, met], totals[0])),
             pa.array(np.append(counts[1, met], totals[1]))],
            names=["feature", "bad", "good"],
        )

    counted = labelled.mapInArrow(count, "feature long, bad long, good long")
    rows = counted.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    table = np.zeros((2, N_FEATURES + 1))
    table[:, rows["feature"].to_numpy(dtype=np.int64)] = rows[["bad", "good"]].to_numpy(dtype=float).T
    (n_bad, n_good), (bad, good_counts) = table[:, -1], table[:, :-1]
    odds = np.log((good_counts + 0.5) / (n_good + 1)) - np.log((bad + 0.5) / (n_bad + 1))
    error = np.sqrt(1 / (good_counts + 0.5) + 1 / (bad + 0.5))
    clear = np.abs(odds) >= np.where(np.arange(N_FEATURES) < WORD_FEATURES, MIN_DEVIATIONS / 2, 1.0) * error
    # Rare features of either class are noise; words must also be met often enough.
    clear &= good_counts + bad >= 10
    return QualityModel(np.where(clear, odds, 0.0), float((n_good + 1) / (n_good + n_bad + 2)))


def text_evidence(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns and ``evidence``, the log-odds that the text alone gives for good quality."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    kept = docs.select(*[F.col(c) for c in keep], F.col(text_col).alias("_text"))
    schema = kept.drop("_text").schema.add("evidence", "double")

    def score(batches):
        for batch in batches:
            for part in text_slices(batch.column(len(keep))):
                owner, feature = _features(part)
                telling = weights.value[feature] != 0
                owner, feature = _distinct(owner[telling], feature[telling])
                odds = np.bincount(owner, weights=weights.value[feature], minlength=part.rows).astype(float)
                columns = [batch.column(k).slice(part.first, part.rows) for k in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(odds)], names=[*keep, "evidence"])

    return kept.mapInArrow(score, schema)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior is worth: small when the groups' means differ by more than chance."""
    row = groups.agg(
        F.sum(F.pow(F.col("good") / F.col("n") - mean, 2) * F.col("n")).alias("spread"),
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
    ).first()
    if not row["n"] or row["groups"] < 2:
        return 1e6
    noise = mean * (1 - mean)
    between = max(row["spread"] - row["groups"] * noise, 0.0) / row["n"]
    return float(np.clip(noise / between if between > 0 else 1e6, 1.0, 1e6))


def with_site_quality(
    scored: DataFrame, good_share: float, host_col: str = "source", path_col: str = "lang"
) -> DataFrame:
    """Add ``host_good``, ``path_good`` and ``p_good`` to documents that carry ``evidence``.

    ``scored`` should be a saved table. Documents without a host or path form a site of their own.
    """
    p = _probability(F.col("evidence") + float(np.log(good_share / (1 - good_share))))
    paths = saved(
        scored.groupBy(F.col(host_col).alias("_host"), F.col(path_col).alias("_path"))
        .agg(F.sum(p).alias("good"), F.count("*").alias("n")),
        "site-quality",
    )
    hosts = paths.groupBy("_host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = float(np.clip(total[0] / total[1], 1e-3, 1 - 1e-3)) if total[1] else good_share
    host_worth, path_worth = _strength(hosts, mean), _strength(paths, mean)
    host_good = (F.col("good") + host_worth * mean) / (F.col("n") + host_worth)
    hosts = hosts.select(F.col("_host").alias("_of"), host_good.alias("host_good"))
    path_good = (F.col("good") + path_worth * F.col("host_good")) / (F.col("n") + path_worth)
    sites = saved(
        paths.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).select(
            "_host", "_path", "host_good", path_good.alias("path_good")
        ),
        "site-quality",
    )
    joined = scored.join(
        small_side(sites),
        F.col(host_col).eqNullSafe(F.col("_host")) & F.col(path_col).eqNullSafe(F.col("_path")),
    )
    bounded = F.least(F.greatest(F.col("path_good"), F.lit(1e-3)), F.lit(1 - 1e-3))
    return joined.drop("_host", "_path").withColumn("p_good", _probability(F.col("evidence") + _log_odds(bounded)))


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
) -> DataFrame:
    """Per row: id, host, path, ``evidence``, ``host_good``, ``path_good``, ``p_good`` and ``kept``.

    A null text counts as an empty one. Repeated rows each get a row.
    """
    scored = saved(text_evidence(docs, model, text_col, (id_col, host_col, path_col)), "quality-evidence")
    judged = with_site_quality(scored, model.good_share, host_col, path_col)
    return judged.withColumn("kept", F.col("p_good") >= KEEP_PROBABILITY)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", host_col: str = "source",
              path_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, unchanged.

    Rows that repeat an id stay or go together: they stay when one of them is good.
    """
    judged = classify_quality(docs, model, id_col, text_col, host_col, path_col)
    rejected = judged.groupBy(F.col(id_col).alias("_id")).agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    ids = small_side(saved(rejected.select("_id"), "quality-rejected"))
    return docs.join(ids, docs[id_col].eqNullSafe(ids["_id"]), "left_anti")
