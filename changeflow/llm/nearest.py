"""Exact search for the vectors with the highest inner products.

Vectors lie in blocks, dimension after dimension.  A query adds up its products a few
dimensions at a time over a whole block.  What the remaining dimensions can still add is
bounded by the lengths of both remainders, and vectors that cannot reach the best found so
far are left out of the next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from changeflow.llm import frames

BLOCK = 4096
QUERIES = 512
STRIDE = 8
#: Blocks of rows and of queries that meet in one cell of the grid.
CELL = (4, 32)
BLOCK_ROW = "number bigint, width int, ids binary, parts binary"


def integers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 * x) of every component, as vectors x dimensions, and which vectors count.

    Vectors that are NULL or hold NULL or non-finite components do not; shorter ones are
    filled up with zeros."""
    lists = [v if v is not None and None not in v else None for v in vectors.to_pylist()]
    width = max((len(v) for v in lists if v is not None), default=0)
    out, valid = np.zeros((len(lists), width)), np.zeros(len(lists), bool)
    for i, vector in enumerate(lists):
        if vector is not None:
            out[i, :len(vector)] = vector
            valid[i] = np.isfinite(out[i]).all()
    return np.floor(256 * out[valid]).astype(np.int64), valid


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack (id, vector) rows into blocks of ``size``, dimension by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in frames.refilled(batches, size):
            values, valid = integers(part.column("vector"))
            ids = part.column("id").to_numpy()[valid]
            if len(ids):
                least, greatest = values.min(initial=0), values.max(initial=0)
                length = next(n for n in (2, 4, 8) if -(1 << 8 * n - 1) <= least and greatest < 1 << 8 * n - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([values.shape[1]], pa.int32()), pa.array([ids.astype("<i8").tobytes()]),
                     pa.array([np.ascontiguousarray(values.T).astype(f"<i{length}").tobytes()])], ["number", "width", "ids", "parts"])
                number += 1

    return rows.mapInArrow(run, BLOCK_ROW)


def unpacked(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and its components, filled up with zeros to ``width`` dimensions."""
    ids, parts = np.frombuffer(row["ids"], "<i8"), row["parts"]
    out = np.zeros((width, len(ids)), np.int64)
    if row["width"]:
        out[:row["width"]] = np.frombuffer(parts, f"<i{len(parts) // (row['width'] * len(ids))}").reshape(row["width"], -1)
    return ids, out


def remainders(parts: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector from every stride on (strides + 1 x vectors)."""
    squares = np.add.reduceat(parts.astype(float) ** 2, range(0, len(parts), STRIDE), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(parts.shape[1])]))


def search(query: np.ndarray, own: int, parts: np.ndarray, left: np.ndarray, ids: np.ndarray, most: int):
    """The ``most`` best (ids, scores) of one block, ties to the smaller id."""
    alive = np.flatnonzero(ids != own)
    if not len(alive):
        return ids[:0], ids[:0]
    mass = remainders(query[:, None])[:, 0]
    scores, floor = np.zeros(len(alive), np.int64), None
    for step, start in enumerate(range(0, len(query), STRIDE)):
        block = parts[start:start + STRIDE]
        scores = scores + query[start:start + STRIDE] @ (block if len(alive) == len(ids) else block[:, alive])
        if floor is None and len(alive) > most:
            # The most promising so far, scored in full, set what others must reach.
            best = np.argpartition(-scores, most - 1)[:most]
            floor = (query @ parts[:, alive[best]]).min()
        if floor is not None:
            reach = scores + mass[step + 1] * left[step + 1][alive] * (1 + 1e-9) + 1e-6
            keep = reach >= floor
            if keep.mean() < 0.8 or start + STRIDE >= len(query):
                alive, scores = alive[keep], scores[keep]
    order = np.lexsort((ids[alive], -scores))[:most]
    return ids[alive[order]], scores[order]


def best_matches(queries: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """For each query (id, vector) the ``most`` rows (id, vector) with the highest inner
    product of integer components: query_id, rank from 1, vec_id, score.

    A row with the query's own id is left out.  Every block of queries meets every block of
    rows in one of many cells of a grid, so no task holds all rows or all queries."""
    rows = frames.stored(blocks(rows, BLOCK), "vectors")
    queries = frames.stored(blocks(queries, QUERIES), "queries")

    def run(held: pa.Table, wanted: pa.Table) -> pa.Table:
        held, wanted = held.to_pylist(), wanted.to_pylist()
        width = max([1, *(row["width"] for row in held + wanted)])
        asked = [unpacked(row, width) for row in wanted]
        found = [(np.zeros(0, np.int64),) * 3]
        for row in held:
            ids, parts = unpacked(row, width)
            left, largest = remainders(parts), np.abs(parts).max(initial=0)
            for q_ids, queries in asked:
                # Floats multiply faster, and are exact while all sums are below 2 ** 53.
                kind = float if float(largest) * np.abs(queries).max(initial=0) * width < 2 ** 53 else np.int64
                block = parts.astype(kind)
                for query, own in zip(queries.T.astype(kind), q_ids):
                    best, scores = search(query, own, block, left, ids, most)
                    found.append((np.full(len(best), own), best, scores.astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "vec_id", "score"])

    found = frames.in_cells(rows, queries, CELL, run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    rows = frames.table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return best_matches(rows.where("id % 50 = 0"), rows, 5)
