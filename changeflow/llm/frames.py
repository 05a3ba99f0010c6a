"""Helpers that run numpy work on text columns inside Spark tasks.

Work on texts is done per Arrow batch, in slices of bounded size, so a task's memory
depends on the slice size and its longest text, never on the number of rows.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from changeflow import session

SLICE_BYTES = 1 << 19
#: Most bytes that Spark hands to a task's Python process at once, and takes space for on both sides.
BATCH_BYTES = 4 << 20


def ready(spark: SparkSession) -> SparkSession:
    """Set the checkpoint folder and send this package to the executors, once a session."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    context = spark.sparkContext
    if not getattr(context, "_changeflow_shipped", False):
        package = Path(session.__file__).parent
        archive = os.path.join(tempfile.mkdtemp(prefix="changeflow-"), "changeflow.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for path in sorted(package.rglob("*.py")):
                out.write(path, path.relative_to(package.parent))
        context.addPyFile(archive)
        context._changeflow_shipped = True
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table, with this package ready on the executors."""
    return ready(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder below the shared checkpoint folder and read it back,
    so that later steps neither repeat its work nor depend on the executors that did it."""
    spark = frame.sparkSession
    path = f"{session.checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def in_cells(rows: DataFrame, queries: DataFrame, sizes: tuple[int, int],
             run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Have every block of ``rows`` meet every block of ``queries``; both have a ``number``.

    They meet in the cells of a grid, each with about ``sizes`` blocks of either side, which
    ``run`` gets as two tables.  Both sides are shuffled to their cells.  A join could send the
    side with the smaller files to every task, in as many copies as the other side has lanes."""
    row_lanes, query_lanes = (1 + side.count() // size for side, size in zip((rows, queries), sizes))

    def placed(side: DataFrame, own: str, lanes: int, other: str, others: int):
        return side.select("*", F.pmod(F.xxhash64("number"), F.lit(lanes)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("row_lane", "query_lane")

    return placed(rows, "row_lane", row_lanes, "query_lane", query_lanes).cogroup(
        placed(queries, "query_lane", query_lanes, "row_lane", row_lanes)).applyInArrow(run, schema)


def release(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.  It does so when the driver
    collects garbage, which may be long after a large step ended."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``most`` bytes (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def refilled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size`` rows, but for the last."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        while count >= size:
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            yield whole.slice(0, size)
            held, count = [whole.slice(size)], count - size
    if count:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def annotate(docs: DataFrame, column: str, fields: str, compute: Callable[[pa.Array], list],
             keep: list[str] | None = None) -> DataFrame:
    """Append columns computed from one text column.

    ``compute`` takes a slice of the column and returns one array per field of ``fields``
    (a DDL string).  ``keep`` names the input columns to carry along, all by default.  An
    input column whose name a new one takes is replaced."""
    added = StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    schema = StructType([docs.schema[c] for c in kept] + list(added))
    source = docs.select(*(f"`{c}`" for c in dict.fromkeys([*kept, column])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            arrays = [part.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                arrays + [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part.column(column))],
                names=[f.name for f in schema])

    return source.mapInArrow(run, schema)
