"""Hard negatives for contrastive training: rows of another label that score almost as high as
an anchor's positives.

Scores are exact inner products, found by segment summaries.  Every vector is cut into
segments, and the mean and deviation of each are stored beside it.  The product of the means
estimates a segment's share of a score, and the product of the deviations bounds the error.
Rows that cannot be among the wanted ones by these bounds leave; the others are bounded again
with shorter segments, and only those that remain are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from changeflow.llm import frames

BLOCK = 4096
ANCHORS = 512
#: Blocks of rows and of anchors that meet in one cell of the grid.
CELL = (4, 32)
#: Lengths of the segments, from coarse to fine.
SEGMENTS = (16, 4)
#: What rounding can add to a bound, relative to the product of the vectors' lengths.
SLACK = 1e-12
LARGEST = 1 << 62
PACKED = "number bigint, width int, ids binary, labels binary, vectors binary, windows binary, summaries array<binary>"


def integers(vectors: pa.Array) -> np.ndarray:
    """floor(256 * x) of every component; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(sizes.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.floor(256 * out)


def summary(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments (2 x vectors x segments), scaled so that products
    of means and of deviations add up to scores and to errors."""
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    parts = filled.reshape(len(vectors), -1, length)
    means = parts.mean(2)
    return np.stack([means, np.sqrt(((parts - means[..., None]) ** 2).mean(2))]) * np.sqrt(length)


def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Store (id, label, vector, windows) rows as blocks of ``size`` with their summaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in frames.refilled(batches, size):
            ids, first = np.unique(part.column("id").to_numpy(), return_index=True)
            vectors = integers(part.column("vector"))[first]
            windows = part.column("windows").flatten().to_numpy().reshape(part.num_rows, -1)[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([vectors.shape[1]], pa.int32()), pa.array([ids.astype("<i8").tobytes()]),
                 pa.array([part.column("label").to_numpy()[first].astype("<i8").tobytes()]), pa.array([vectors.astype("<f8").tobytes()]),
                 pa.array([windows.astype("<i8").tobytes()]),
                 pa.array([[summary(vectors, length).astype("<f8").tobytes() for length in SEGMENTS]])],
                [field.split()[0] for field in PACKED.split(", ")])
            number += 1

    return frames.stored(rows.select("id", "label", "vector", "windows").mapInArrow(run, PACKED), name)


class Block:
    def __init__(self, row: dict, width: int):
        self.ids, self.labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
        n = len(self.ids)
        held = np.frombuffer(row["vectors"], "<f8").reshape(n, -1)
        self.vectors = np.pad(held, ((0, 0), (0, width - held.shape[1])))
        self.windows = np.frombuffer(row["windows"], "<i8").reshape(n, -1, 2)
        self.summaries = []
        for length, data in zip(SEGMENTS, row["summaries"]):
            own = np.frombuffer(data, "<f8").reshape(2, n, -1)
            self.summaries.append(np.pad(own, ((0, 0), (0, 0), (0, -(-width // length) - own.shape[2]))))
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.largest = np.abs(self.vectors).max(initial=0)


def contenders(low: np.ndarray, high: np.ndarray, windows: np.ndarray, most: int) -> np.ndarray:
    """Which rows, with scores from ``low`` to ``high``, can be among the ``most`` highest of a
    window (least and greatest score)."""
    kept = np.zeros(len(low), bool)
    for least, greatest in windows:
        sure = low[high <= greatest]
        if len(sure) >= most:
            least = max(least, np.partition(sure, len(sure) - most)[len(sure) - most])
        kept |= (high >= least) & (low <= greatest)
    return kept


def cell(anchors: Block, rows: Block, same_label: bool, most: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, window, ids, scores) of the best rows of a block for each anchor and window."""
    (means, spreads), (row_means, row_spreads) = anchors.summaries[0], rows.summaries[0]
    middle, error = means @ row_means.T, spreads @ row_spreads.T
    slack = SLACK * anchors.lengths[:, None] * rows.lengths
    whole = anchors.largest * rows.largest * anchors.vectors.shape[1] < 2 ** 53  # floats are exact
    for i, own in enumerate(anchors.ids):
        able = np.flatnonzero(((rows.labels == anchors.labels[i]) == same_label) & (rows.ids != own))
        reach = error[i, able] + slack[i, able]
        able = able[contenders(middle[i, able] - reach, middle[i, able] + reach, anchors.windows[i], most)]
        for mine, theirs in zip(anchors.summaries[1:], rows.summaries[1:]):
            centre, reach = theirs[0, able] @ mine[0, i], theirs[1, able] @ mine[1, i] + slack[i, able]
            able = able[contenders(centre - reach, centre + reach, anchors.windows[i], most)]
        query, held = anchors.vectors[i], rows.vectors[able]
        scores = (held @ query if whole else held.astype(np.int64) @ query.astype(np.int64)).astype(np.int64)
        for window, (least, greatest) in enumerate(anchors.windows[i]):
            inside = np.flatnonzero((scores >= least) & (scores <= greatest))
            if len(inside) > most:
                floor = np.partition(scores[inside], len(inside) - most)[len(inside) - most]
                inside = inside[scores[inside] >= floor]
            best = inside[np.lexsort((rows.ids[able[inside]], -scores[inside]))[:most]]
            yield own, window, rows.ids[able[best]], scores[best]


def best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For each anchor and each of its windows the ``most`` highest scoring rows of the same
    label, or of all others: anchor_id, window, rank, row_id, score.

    Both sides are packed blocks.  They meet in the cells of a grid, so a task holds a few
    blocks whatever the number of rows, and a common label is spread over all cells."""
    def run(held: pa.Table, asking: pa.Table) -> pa.Table:
        held, asking = held.to_pylist(), asking.to_pylist()
        width = max((row["width"] for row in held + asking), default=0)
        asking = [Block(row, width) for row in asking]
        found = [(np.zeros(0, np.int64),) * 4]
        for block in (Block(row, width) for row in held):
            for anchors in asking:
                found += [(np.full(len(ids), own), np.full(len(ids), window), ids, scores)
                          for own, window, ids, scores in cell(anchors, block, same_label, most)]
        own, window, ids, scores = (np.concatenate(column) for column in zip(*found))
        return pa.table([own, window.astype(np.int32), ids, scores], ["anchor_id", "window", "row_id", "score"])

    found = frames.in_cells(rows, anchors, CELL, run, "anchor_id bigint, window int, row_id bigint, score bigint").distinct()
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Per anchor and positive the highest scoring rows of other labels whose score is ``least``
    to ``most`` percent of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Both inputs have id, label and vector; more columns do not matter.  An anchor's positives
    are the highest scoring other rows of its label.  Ties go to the smaller id.  Rows without
    id, label or vector, or with a component that is NULL or not finite, take no part.  A
    repeated row counts once; rows of one id must be equal.  No rows or no anchors, no result."""
    def valid(side: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above all numbers
        return side.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), vector.alias("vector")).where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & whole)

    everything = F.array(F.lit(-LARGEST), F.lit(LARGEST))
    held = packed(valid(rows).withColumn("windows", everything), BLOCK, "vectors")
    asking = valid(anchors)
    found = frames.stored(best_in_windows(packed(asking.withColumn("windows", everything), ANCHORS, "anchors"), held, True, positives), "positives")

    # Scores are whole numbers, so the percentages become a least and a greatest score.
    low = F.expr(f"({least} * score + if(score > 0, 99, 0)) div 100")
    high = F.expr(f"({most} * score - if(score < 0, 99, 0)) div 100")
    ranges = found.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", F.array(low, high)))).alias("of"))
    windows = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda rank: F.coalesce(F.col("of")[rank], F.array(F.lit(1), F.lit(0)))))
    asking = asking.join(ranges.select(F.col("anchor_id").alias("id"), windows.alias("windows")), "id")
    others = best_in_windows(packed(asking, ANCHORS, "anchors"), held, False, negatives)
    known = found.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return others.join(known, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
