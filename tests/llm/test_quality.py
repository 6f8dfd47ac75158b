"""Quality rules against a plain count, and the classifier on documents it has not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from labelfold.llm.quality_classifier import classify_quality, fit_quality_model, keep_good
from labelfold.llm.quality_rules import passes, quality_ledger, rule_ablation
from tests.llm.rows import documents, no_documents, odd_documents, text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(value: str | None) -> tuple:
    value = value or ""
    words, seen, repeated, covered = WORD.findall(value), set(), 0, set()
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    for k in range(len(words) - 7):
        if windows[tuple(words[k : k + 8])] > 1:
            covered |= set(range(k, k + 8))
    for line in filter(WORD.search, value.split("\n")):
        repeated += line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value)), repeated, len(covered)


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choice(["a ", "b ", "\n", "é", "# ", "\t"]) for _ in range(draw.randint(0, 80))) for _ in range(300)]
    rows = quality_ledger(documents(spark, [*texts, None, ""])).collect()
    for r in rows:
        value = [*texts, None, ""][r.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(value)


def test_policies_and_ablation(spark):
    texts = [text(1, 50), "too few", text(2, 9) + "\n" + " ".join([text(3, 10)] * 9), " ".join(f"{w}$$" for w in text(4, 40).split())]
    ledger = quality_ledger(documents(spark, texts))
    kept = {r.doc_id: (r.early, r.now) for r in ledger.select("doc_id", passes("2024-1").alias("early"), passes().alias("now")).collect()}
    assert kept == {0: (True, True), 1: (False, False), 2: (False, False), 3: (True, False)}
    alone = {r.rule: (r.n_failed, r.n_failed_alone) for r in rule_ablation(ledger).collect()}
    assert alone["too_few_words"] == alone["many_symbols"] == alone["repeated_words"] == (1, 1)
    assert len(quality_ledger(odd_documents(spark)).collect()) == 11
    assert quality_ledger(no_documents(spark)).count() == 0


def test_classifier_on_unseen_documents(spark):
    def sample(k: int) -> str:
        good, tail = text(k, 60), text(10_000 + k, 60)
        return good if k % 3 else (" ".join(f"{w}%%%" for w in tail.split()) if k % 2 else f"{tail} stupid worthless trash")

    docs = documents(spark, [sample(k) for k in range(900)])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels, F.col("quality") == 1)
    rows = classify_quality(docs.where("doc_id >= 600"), model).collect()
    assert len(rows) == 300 and sum(r.kept == (r.doc_id % 3 > 0) for r in rows) >= 290
    odd = odd_documents(spark)
    assert classify_quality(odd, model).count() == 11 and keep_good(odd, model).columns == odd.columns
    assert classify_quality(no_documents(spark), model).count() == 0
    untrained = fit_quality_model(docs, labels.where("false"), F.col("quality") == 1)
    assert classify_quality(docs, untrained).where("kept").count() == 900


def test_sparse_sites_lean_on_the_corpus(spark):
    from labelfold.llm.quality_classifier import with_site_quality

    rows = [(k, "good", "a", 3.0) for k in range(400)] + [(k, "bad", "a", -3.0) for k in range(400)]
    rows += [(1, "new", "a", -3.0), (2, None, None, 0.0)]
    scored = spark.createDataFrame(rows, "doc_id long, source string, lang string, evidence double")
    sites = {r.source: r.path_good for r in with_site_quality(scored, 0.5).collect()}
    assert sites["bad"] < 0.1 < sites["new"] < 0.5 < 0.9 < sites["good"] and len(sites) == 4
