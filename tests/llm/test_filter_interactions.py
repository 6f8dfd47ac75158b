"""Filter interactions against running all filters in every order, one document at a time."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from labelfold.llm.filter_interactions import FILTERS, filter_failures, filter_interactions, lattice_edges, order_steps
from tests.llm.rows import SCHEMA, no_documents, odd_documents, text

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good", "shapley"]


def failed_filters(rows) -> list[set]:
    """The filters that each (id, text) row fails."""
    smallest = {}
    for doc_id, value in rows:
        if doc_id is not None:
            smallest[value or ""] = min(smallest.get(value or "", doc_id), doc_id)
    out = []
    for doc_id, value in rows:
        value = value or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", value)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", value)) > 3 * len(value),
            "D": bool(re.search(r"[#$%&*|]", value)),
            "E": doc_id is not None and doc_id > smallest[value],
        }
        out.append({name for name, fail in fails.items() if fail})
    return out


def run_every_order(documents) -> dict:
    """Counts of each step, from documents given as (part, failed filters, good)."""
    found, shapley = {}, Counter()
    for part in {d[0] for d in documents}:
        own = [d for d in documents if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = [d for d in own if name in d[1]]
                shapley[part, name] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in own), sum(d[2] for d in gone)
                )
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def audited(docs) -> dict:
    rows = filter_interactions(filter_failures(docs), losses={"good": F.col("doc_id") % 3 == 0}).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_running_every_order(spark):
    draw = random.Random(3)
    texts = [text(k % 40, draw.choice([20, 250])) for k in range(120)]
    texts = [t + draw.choice(["", " #tag", " AB" * 60, " so so" * 300]) for t in texts]
    rows = [(k, t, draw.choice(["en", "de", "", None]), None, 0, 1, "x", 2) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    fails = failed_filters([(r[0], r[1]) for r in rows])
    assert set().union(*fails) == set("ABCDE")
    assert audited(docs) == run_every_order([(r[2] or "", f, r[0] % 3 == 0) for r, f in zip(rows, fails)])


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [tuple(r) for r in docs.collect()]
    fails = failed_filters([(r[0], r[1]) for r in rows])
    expected = run_every_order([(r[2] or "", f, r[0] is not None and r[0] % 3 == 0) for r, f in zip(rows, fails)])
    assert audited(docs) == expected and {key[0] for key in expected} == {"", "en", "de"}
    assert audited(no_documents(spark)) == {}


def test_path_counts_equal_the_orders_on_each_edge():
    used = Counter((before, bit) for _, _, before, bit in order_steps(FILTERS))
    assert {(before, bit): orders for before, bit, orders in lattice_edges(len(FILTERS))} == used
