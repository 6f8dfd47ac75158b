"""Reports on model versions against plain loops over small tables made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from labelfold.functions.sign_test import sign_test
from labelfold.operators import compare, curves, errors, scoring

PREDICTIONS = (
    "model string, item_id string, true_label string, split string, predicted_label string, confidence double, "
    "scores map<string,double>"
)
RESPONSES = (
    "response_id long, model string, path string, requested_at timestamp, "
    "predictions array<struct<tag_name:string,probability:double>>, error string"
)
START = datetime(2026, 5, 1, tzinfo=timezone.utc)


def test_sign_test_equals_exact_fractions():
    for wins in [*range(0, 40), 1200]:
        for losses in [*range(0, 40, 3), 1100, 1300]:
            n, k = wins + losses, min(wins, losses)
            exact = min(Fraction(1), Fraction(2 * sum(math.comb(n, i) for i in range(k + 1)), 2**n))
            assert math.isclose(sign_test(wins, losses), exact, rel_tol=1e-9, abs_tol=1e-300)
    # Far beyond what powers of two fit a double, it agrees with the normal curve.
    assert math.isclose(sign_test(10**10, 10**10 + 200_000), math.erfc(199_999 / math.sqrt(4e10 + 4e5)), rel_tol=1e-6)
    assert sign_test(0, 10**9) == 0


def predictions(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for model in ("m1", "m2", "m3"):
        for k in range(90):
            if draw.random() < 0.2:
                continue
            scores = {label: draw.randint(0, 8) / 8 for label in "abc" if draw.random() < 0.9} | {"else": 0.125}
            best = max(scores, key=lambda label: (scores[label], [-ord(c) for c in label]))
            rows.append((model, f"i{k}", "abcd"[k % 3] if k else "d", "train" if k % 4 else "test", best, scores[best], scores))
    return rows


def test_thresholds_equal_trying_every_score(spark):
    rows = predictions(1)
    classes = spark.createDataFrame([(label,) for label in "abce"], "label string")
    table = spark.createDataFrame(rows, PREDICTIONS).repartition(3)
    tuned = curves.tune_thresholds(curves.one_vs_rest(table.where("split = 'train'"), classes))
    found = curves.metrics_at_thresholds(curves.one_vs_rest(table.where("split = 'test'"), classes), tuned).collect()
    assert len(found) == 12

    def measure(part, label, threshold):
        tp = sum(r[2] == label and r[6].get(label, 0.0) >= threshold for r in part)
        hits = sum(r[6].get(label, 0.0) >= threshold for r in part)
        positives = sum(r[2] == label for r in part)
        return tp / hits if hits else 0.0, tp / positives if positives else 0.0, 2 * tp / (hits + positives) if hits + positives else 0.0

    for r in found:
        train = [p for p in rows if p[0] == r.model and p[3] == "train"]
        test = [p for p in rows if p[0] == r.model and p[3] == "test"]
        assert r.support == sum(p[2] == r.label for p in test) and r.f1_default == measure(test, r.label, 0.5)[2]
        if r.label == "e":
            assert (r.threshold, r.f1_train, r.precision, r.recall, r.f1) == (None,) * 5
            continue
        f1, threshold = max((measure(train, r.label, t)[2], t) for t in {p[6].get(r.label, 0.0) for p in train})
        assert (r.threshold, r.f1_train) == (threshold, f1)
        assert (r.precision, r.recall, r.f1) == measure(test, r.label, threshold)


def test_persistent_errors(spark):
    rows = predictions(2)
    expected = {}
    for item in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == item]
        if len(own) > 1 and all(r[4] != r[2] for r in own):
            said = {r[4] for r in own}
            expected[item] = (own[0][2], own[0][3], len(own), said.pop() if len(said) == 1 else None, sum(r[5] for r in own) / len(own))
    found = errors.persistent_errors(spark.createDataFrame(rows, PREDICTIONS)).collect()
    assert expected and {r.item_id: (r.label, r.split, r.n_models, r.agreed_label, pytest.approx(r.mean_confidence)) for r in found} == expected


def test_versions_on_common_items(spark):
    rows = [r for r in predictions(3) if r[0] != "m2" or r[1] < "i5"]
    days = {"m2": 1, "m3": 2, "m1": 2, "idle": 3}
    versions = spark.createDataFrame([(m, START + timedelta(days=d)) for m, d in days.items()], "model string, trained_at timestamp")
    found = {(r.base, r.new): r for r in compare.compare_on_common_items(versions, spark.createDataFrame(rows, PREDICTIONS)).collect()}
    order = ["m2", "m1", "m3", "idle"]
    assert set(found) == {(a, b) for k, a in enumerate(order) for b in order[k + 1:]}
    for (base, new), r in found.items():
        right = [{p[1]: p[4] == p[2] for p in rows if p[0] == m} for m in (base, new)]
        counts = Counter((right[0][i], right[1][i]) for i in right[0].keys() & right[1].keys())
        both, base_only, new_only, wrong = (counts[k] for k in ((True, True), (True, False), (False, True), (False, False)))
        n = sum(counts.values())
        assert (r.n_common, r.n_both_right, r.n_base_only, r.n_new_only, r.n_both_wrong) == (n, both, base_only, new_only, wrong)
        shares = ((both + base_only) / n, (both + new_only) / n) if n else (None, None)
        assert (r.accuracy_base, r.accuracy_new) == shares and r.p_value == sign_test(new_only, base_only)
        assert r.delta == (shares[1] - shares[0] if n else None)


def calls(seed: int) -> list[tuple]:
    """Scoring calls with repeated log lines, calls of one moment, retries and calls logged late."""
    draw = random.Random(seed)
    rows = []
    for k in range(600):
        path = "hot" if draw.random() < 0.4 else f"p{draw.randint(0, 40)}"
        error = draw.choice(["Timeout", "timeout", "429", None, None])
        predictions = None if error else draw.choice([[("a", 0.5)], [], None, [("a", float("nan"))], [("a", 0.1), ("a", 0.2)]])
        at = START + timedelta(microseconds=draw.choice([draw.randint(0, 10**9), 1_000_000 * draw.randint(0, 900)]))
        rows.append((k, draw.choice(["m1", "m2"]), path, at, predictions, error))
    rows += draw.sample(rows, 80)
    draw.shuffle(rows)
    return rows


def test_retry_latency_equals_a_plain_loop(spark):
    rows = calls(4) + [(9000, "m3", "p", START, None, "Never"), (9001, "m3", "p", START, [("a", 1.0)], None)]
    once = {r[0]: r for r in rows}.values()
    waits = defaultdict(list)
    for r in once:
        if r[5] is not None:
            later = [s[3] for s in once if s[5] is None and s[1:3] == r[1:3] and s[3] > r[3]]
            waits[r[1], r[5]].append((min(later) - r[3]) // timedelta(microseconds=1) if later else None)
    expected = {}
    for key, values in waits.items():
        known = sorted(w for w in values if w is not None)
        some = [known[0], known[math.ceil(len(known) / 2) - 1], known[math.ceil(len(known) * 9 / 10) - 1], known[-1]] if known else None
        expected[key] = (len(values), len(known), *([w / 1e6 for w in some] if some else [None] * 4))
    found = scoring.retry_latency(spark.createDataFrame(rows, RESPONSES).repartition(3)).collect()
    assert {(r.model, r.error): tuple(r)[2:] for r in found} == expected
    assert scoring.retry_latency(spark.createDataFrame([], RESPONSES)).count() == 0


def test_missing_scores_complete_the_test_set(spark):
    rows = calls(5)
    responses = spark.createDataFrame(rows, RESPONSES)
    clean = {(r.model, r.path): (r.attempts, r.status, r.error) for r in scoring.clean_scorer_responses(responses, "/").collect()}
    assert {(r.model, r.path): (r.attempts, r.status, r.error) for r in scoring.call_statuses(responses).collect()} == clean
    assert {status for _, status, _ in clean.values()} == {"valid", "invalid", "failed"}
    paths = ["hot", *[f"p{k}" for k in range(45)]]
    split = spark.createDataFrame([(f"id-{p}", "x", p, "train" if p == "p3" else "test") for p in paths], "item_id string, label string, path string, split string")
    versions = spark.createDataFrame([("m1", "one"), ("m2", None), ("idle", "new")], "model string, published_name string")
    found = scoring.missing_scores(scoring.call_statuses(responses), split, versions).collect()
    expected = {}
    for model, name in (("m1", "one"), ("idle", "new")):
        for path in paths:
            attempts, status, error = clean.get((model, path), (0, "never_sent", None))
            if path != "p3" and status != "valid":
                expected[model, f"id-{path}"] = (name, "x", path, status, attempts, error)
    assert {(r.model, r.item_id): (r.published_name, r.label, r.path, r.reason, r.attempts, r.last_error) for r in found} == expected
    assert len(found) == len(expected)
