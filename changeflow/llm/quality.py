"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one
integer whose bits say which rules failed.  A policy is a set of rules under a version
name, so a new policy, or the effect of dropping a rule, needs no second look at texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import frames, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals")
SYMBOLS = words.byte_set(b"#*$%&|<>")
CAPITALS = words.byte_set(range(65, 91))
LETTERS = words.byte_set([*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)])
CONTINUATION = words.byte_set(range(0x80, 0xC0))


class Rule(NamedTuple):
    name: str
    fails: str  # SQL over the measurements


#: The position of a rule is its bit; append new rules, never reorder them.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("capitals", "2 * n_capitals > n_letters"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("long_words", "word_chars > 20 * n_words"),
)
BASE = ("few_words", "repeated_words")
#: Versions stay as they are once used; a change of mind is a new version.
POLICIES = {
    "base-1": BASE,
    "prose-1": (*BASE, "many_symbols", "capitals", "repeated_lines", "long_words"),
}


def mask(rules) -> int:
    """The bits of the named rules."""
    position = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << position[name] for name in set(rules))


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = words.text_bytes(texts)
    starts, ends, before = words.spans(data, offsets, words.SPACES)
    hashes = words.Hashes(data)
    n_words = np.diff(before)
    text_of = np.repeat(np.arange(len(texts)), n_words)

    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        window = words.triples(hashes.of(starts, ends))
        whole = text_of[2:] == text_of[:-2]
        keys = words.mix(window + text_of[2:].astype(np.uint64) * words.FIRST)[whole]
        _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
        found = np.flatnonzero(whole)[size[group] > 1]
        for shift in range(3):
            repeated[found + shift] = True

    line_starts, line_ends, lines_before = words.spans(data, offsets, words.NEWLINE)
    line_text = np.repeat(np.arange(len(texts)), np.diff(lines_before))
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_keys = words.mix(hashes.of(line_starts, line_ends) + line_text.astype(np.uint64) * words.FIRST)[worded]
    _, firsts = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(line_text[worded], minlength=len(texts))
    distinct = np.bincount(line_text[worded][firsts], minlength=len(texts))

    in_word = ~(words.SPACES | CONTINUATION)[data]
    return [n_words, words.per_text(in_word, offsets), words.per_text(SYMBOLS[data], offsets),
            n_lines - distinct, words.per_text(repeated, before), n_lines,
            words.per_text(LETTERS[data], offsets), words.per_text(CAPITALS[data], offsets)]


def ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append the measurements and ``failures``, the bits of the failed rules.

    A NULL or empty text has no words and fails ``few_words``.  Repeated rows are judged
    alike, each on its own."""
    measured = frames.annotate(docs, text, ", ".join(f"{m} bigint" for m in MEASURES), _measure, keep)
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str):
    """Condition on a ledger: no rule of the policy failed."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by distinct failure bits, of which there are at most
    two to the number of rules."""
    bits = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).alias("bit"))
                                for name in POLICIES[policy])))
    return (rows.groupBy(bits.alias("bits")).count().select("bits", "count", rules.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_by_this")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and tell whether it is clean enough to train on."""
    rows = ledger(frames.table(spark, folder, "documents"), keep=["doc_id"])
    return rows.select("doc_id", *MEASURES[:5],
                       (F.col("failures").bitwiseAND(F.lit(mask(BASE))) != 0).alias("base_failed"),
                       passes("prose-1").alias("kept"), "failures")
