"""Order-dependent steps (previous row, running state) that never sort a whole key
in one task.

A key (an editor, a page) can hold a large share of all rows.  Rows are first ordered
within (key, block) where a block is a bounded slice of the ordering value; one
summary row per block then carries state across blocks in a second, much smaller
ordered pass.  Both passes together give exactly the answer of one ordered pass over
the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: list[str], order: str, block: Column,
                   value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row in ascending ``order`` within ``keys``
    (ties broken by ``value``); NULL for a key's first row.  ``block`` must be
    non-decreasing in ``order``."""
    rows = df.withColumn("_blk", block)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order, value)
    rows = (rows.withColumn("_rn", F.row_number().over(inner))
            .withColumn("_lag", F.lag(value).over(inner)))
    last = rows.groupBy(*keys, "_blk").agg(
        F.max_by(F.col(value), F.struct(F.col(order), F.col(value))).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    carry = last.withColumn("_carry", F.lag("_last").over(across)).drop("_last")
    joined = rows.join(carry, [*keys, "_blk"], "left")
    result = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return joined.withColumn(out, result).drop("_blk", "_rn", "_lag", "_carry")


def running_max(df: DataFrame, keys: list[str], order: str, block: Column,
                value: str, out: str) -> DataFrame:
    """``out`` = the greatest non-NULL ``value`` over rows up to and including each
    row in ascending ``order`` within ``keys``."""
    rows = df.withColumn("_blk", block)
    inner = (Window.partitionBy(*keys, "_blk").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_local", F.max(value).over(inner))
    per_block = rows.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    across = (Window.partitionBy(*keys).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_block.withColumn("_carry", F.max("_bmax").over(across)).drop("_bmax")
    joined = rows.join(carry, [*keys, "_blk"], "left")
    return (joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
            .drop("_blk", "_local", "_carry"))


def positions(df: DataFrame, order: list[Column], out: str, keys: list[str] | None = None) -> DataFrame:
    """``out`` = each row's place (from 1) in ``order``, within ``keys`` if these are given,
    which must not be NULL.  ``order`` must leave no ties between different rows.

    All tasks share the sorting: each takes a range of the order, and the rows before it are
    known from one count per range and key."""
    keys = keys or []
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # This number grows from row to row in the whole order; its upper bits tell the range.
    rows = (df.repartitionByRange(tasks, *keys, *order).sortWithinPartitions(*keys, *order)
            .withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)).checkpoint())
    ranges = rows.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    placed = rows.join(ranges.drop("_n"), [*keys, "_range"])
    return placed.withColumn(out, F.col("_at") - F.col("_first") + F.col("_before") + 1).select(*df.columns, out)
