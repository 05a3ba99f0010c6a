"""What each document filter removes, whatever filters run before it.

A set of filters is a coalition whose worth is the number of documents that it removes.
Each document is judged once by all filters.  Counting documents by the set of filters they
fail gives the worth of all coalitions, and from there on no document is needed.  What a
filter removes at its place in an order is the difference between two coalitions.  Its fair
share over all orders comes from potentials (Hart and Mas-Colell), which are worked out from
small coalitions to large ones.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import frames, words

#: Conditions under which a text fails.  The last filter compares documents.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_marks > 0",
}
COPY = "E"
NAMES = "".join(FILTERS) + COPY
COALITIONS = 1 << len(NAMES)
MEASURES = "n_words bigint, n_distinct bigint, n_capitals bigint, n_chars bigint, n_marks bigint, content binary"
MARKS = words.byte_set(b"#$%&*|")
CAPITALS = words.byte_set(range(65, 91))
CONTINUATION = words.byte_set(range(0x80, 0xC0))
#: What is counted of the documents in a coalition: all, those of good quality, toxic ones.
WEIGHTS = ("n", "good", "toxic")
STEPS = "filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def _measure(texts: pa.Array) -> list:
    data, offsets = words.text_bytes(texts)
    starts, ends, before = words.spans(data, offsets, words.SPACES)
    n_words = np.diff(before)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    keys = words.mix(words.Hashes(data).of(starts, ends) + owner * words.FIRST)
    _, firsts = np.unique(keys, return_index=True)
    distinct = np.bincount(owner[firsts].astype(np.int64), minlength=len(texts))
    content = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(offsets, offsets[1:])]
    return [n_words, distinct, *(words.per_text(marks, offsets) for marks in (CAPITALS[data], ~CONTINUATION[data], MARKS[data])), content]


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One short row per document: doc_id, part (its source), content (a digest of the text),
    fails (bits of the filters that judge a text alone), good and toxic (0 or 1)."""
    bits = sum((F.when(F.expr(fails), 1 << i).otherwise(0) for i, fails in enumerate(FILTERS.values())), F.lit(0))
    rows = frames.annotate(docs, "text", MEASURES, _measure, ["doc_id", "source"]).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), "content", bits.alias("fails"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])


def tallies(rows: DataFrame) -> DataFrame:
    """Documents per part and set of filters they fail, copies included: part, fails and the
    weights.  ``rows`` is read twice.

    All copies of a text fail the same filters but the last, which spares the one with the
    smallest id.  So those are counted apart, and nothing is joined back to the copies."""
    def counted(some: DataFrame) -> DataFrame:
        return some.groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "part", "fails", "good", "toxic")
    firsts = counted(rows.groupBy("content").agg(F.min(order).alias("first")).select("first.*"))
    copy = F.col("fails").bitwiseOR(1 << NAMES.index(COPY)).alias("fails")
    taken_out = firsts.select("part", copy, *(-F.col(w) for w in WEIGHTS))
    together = counted(rows).select("part", copy, *WEIGHTS).unionAll(taken_out).unionAll(firsts)
    return together.groupBy("part", "fails").agg(*(F.sum(w).alias(w) for w in WEIGHTS))


def worth(counts: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from the counts by failed filters (last axis)."""
    meets = np.array([[fails & coalition != 0 for fails in range(COALITIONS)] for coalition in range(COALITIONS)])
    return counts @ meets.T


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of each coalition, times the number of orders, which keeps it whole.

    A coalition's potential is the mean, over its members, of its worth's share and of the
    potentials it has without one of them."""
    orders = math.factorial(len(NAMES))
    out = np.zeros_like(removed)
    for coalition in sorted(range(1, COALITIONS), key=int.bit_count):
        members = [1 << i for i in range(len(NAMES)) if coalition >> i & 1]
        out[..., coalition] = (orders * removed[..., coalition] + sum(out[..., coalition ^ m] for m in members)) // len(members)
    return out


def steps(counts: np.ndarray) -> tuple[list, ...]:
    """All orders and steps for parts x weights x sets of failed filters, as columns of STEPS."""
    removed = worth(counts)
    plan = [("".join(order), step, NAMES.index(name), sum(1 << NAMES.index(x) for x in order[:step - 1]))
            for order in itertools.permutations(NAMES) for step, name in enumerate(order, 1)]
    names, places, which, before = (np.array(x) for x in zip(*plan))
    after, everyone = before | 1 << which, COALITIONS - 1
    taken = removed[:, :, after] - removed[:, :, before]
    fair = potentials(removed[:, 0])
    alone = removed[:, 0, 1 << which]
    repeat = len(counts)
    return (np.tile(names, repeat), np.tile(places, repeat).astype(np.int32), (counts[:, 0].sum(1)[:, None] - removed[:, 0, after]).ravel(),
            taken[:, 0].ravel(), (alone - taken[:, 0]).ravel(), (removed[:, 0, everyone, None] - removed[:, 0, everyone ^ 1 << which]).ravel(),
            taken[:, 1].ravel(), taken[:, 2].ravel(), (fair[:, everyone, None] - fair[:, everyone ^ 1 << which]).ravel())


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the filters and step, what the filter at that step removes.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic; more columns
    do not matter.  A NULL text counts as empty and a NULL source as the empty one.  Of rows
    with the same text the one with the smallest id is no copy: a repeated row is a copy of
    itself, and a missing id comes last.  No documents, no rows."""
    found = tallies(frames.stored(judged(docs, labels), "judged"))
    parts = found.groupBy("part").agg(F.collect_list(F.struct("fails", *WEIGHTS)).alias("held"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                counts = np.zeros((part.num_rows, len(WEIGHTS), COALITIONS), np.int64)
                for i, held in enumerate(part.column("held").to_pylist()):
                    for row in held:
                        counts[i, :, row["fails"]] = [row[w] for w in WEIGHTS]
                columns = [pa.array(c) for c in steps(counts)]
                owner = np.repeat(np.arange(part.num_rows), len(columns[0]) // part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("part").take(pa.array(owner)), *columns],
                                                 ["part", *(f.split()[0] for f in STEPS.split(", "))])

    return parts.mapInArrow(run, f"part string, {STEPS}")


def filter_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over all documents."""
    return audit(frames.table(spark, folder, "documents"), frames.table(spark, folder, "labels"))
