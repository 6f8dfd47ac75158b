"""Quality rules kept as a ledger of failure bits.

Every document is measured once, and every rule sets one bit of ``failed`` when the document breaks
it. A policy is a named version that lists the rules that count, so a stricter or looser version is
a bit mask over the saved ledger and needs no second pass over the texts. The same bits tell what
each rule alone is responsible for.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelfold.llm.text_arrays import TextSlice, span_hashes, text_slices, window_hashes, word_spans

REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Each rule is the condition under which a document fails it. The order gives the bits, so new
# rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
BASE_RULES = ("too_few_words", "repeated_words")

POLICIES: dict[str, tuple[str, ...]] = {
    "2024-1": BASE_RULES,
    "2024-2": tuple(RULES),
}
CURRENT_POLICY = "2024-2"


def _measured(part: TextSlice) -> dict[str, np.ndarray]:
    """The measures of each text of a slice."""
    data, rows = part.data, part.rows

    def total(flags: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return running[part.ends[1:]] - running[part.ends[:-1]]

    starts, ends, firsts = word_spans(part)
    n_words = np.diff(firsts)
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    # Words covered by a window that occurs again in the same text.
    windows = np.maximum(n_words - REPEAT_WINDOW_WORDS + 1, 0)
    owner = np.repeat(np.arange(rows), windows)
    at = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner] + firsts[owner]
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(at):
        hashes = window_hashes(span_hashes(data, starts, ends), REPEAT_WINDOW_WORDS)[at]
        order = np.lexsort((hashes, owner))
        equal = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        again = np.zeros(len(at), dtype=bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        np.add.at(covered, at[again], 1)
        np.subtract.at(covered, at[again] + REPEAT_WINDOW_WORDS, 1)
    running = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])

    # Lines with a word, and those among them that equal an earlier one of the text.
    line_starts = np.unique(np.concatenate([part.ends[:-1], np.flatnonzero(data == 10) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_ends[:0]
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    text = np.searchsorted(part.ends, line_starts, side="right") - 1
    hashes = span_hashes(data, line_starts, line_ends)
    order = np.lexsort((hashes, text))
    equal = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return {
        "n_words": n_words,
        "word_chars": total(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": total(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8))),
        "n_dup_lines": np.bincount(text[order][1:][equal], minlength=rows),
        "n_repeat_words": running[firsts[1:]] - running[firsts[:-1]],
        "n_lines": np.bincount(text, minlength=rows),
    }


def rule_bits(rules: Sequence[str]) -> int:
    """Mask of the named rules."""
    places = {name: place for place, name in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, the measures (long) and ``failed``, with one bit for each rule that it breaks.

    A null text is measured like an empty one, which has too few words. Repeated rows each get a row.
    """

    def measure(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                values = _measured(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows)]
                    + [pa.array(values[name].astype(np.int64)) for name in MEASURES],
                    names=["id", *MEASURES],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = rows.mapInArrow(measure, "id long, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long")).withColumnRenamed("id", id_col)


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule rejects."""
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))).alias("failed")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(rule_bits([name])).cast("long").alias("bit"))
        for name in POLICIES[policy]
    ]))
    return (
        counts.select("failed", "count", rules.alias("rule"))
        .groupBy("rule.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("rule.bit")) != 0, F.col("count"))), F.lit(0))
            .alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("rule.bit"), F.col("count"))), F.lit(0))
            .alias("n_failed_alone"),
        )
    )
