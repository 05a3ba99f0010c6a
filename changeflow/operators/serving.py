"""Rankings, top-k, KPIs and previews over merged Gold aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import clock


def ranked(df: DataFrame, order: list[Column], k: int | None = None,
           name: str = "rank") -> DataFrame:
    """Rows in ``order`` with a 1-based position; with ``k`` only the first k, planned
    as a distributed top-k (TakeOrderedAndProject) before the single small ranking."""
    top = df.orderBy(*order).limit(k) if k is not None else df
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_within(df: DataFrame, group: list[str], order: list[Column],
                  k: int | None = None, name: str = "rank", salt: int = 0,
                  salt_cols: list[str] | None = None) -> DataFrame:
    """Rank rows within each group; keep ranks 1..k when ``k`` is given.

    With ``salt`` > 0 a group's rows are first split into ``salt`` sub-groups by a
    hash of ``salt_cols``; each sub-group keeps its own top k and only those
    candidates meet in the final ranking, so a hot group never sorts in one task.
    The result is exact: a group's top k lies within the union of its sub-groups'."""
    rows = df
    if k is not None and salt > 0:
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*(salt_cols or [])), F.lit(salt)))
        inner = Window.partitionBy(*group, "_salt").orderBy(*order)
        rows = (salted.withColumn("_pre", F.row_number().over(inner))
                .where(F.col("_pre") <= k).drop("_pre", "_salt"))
    window = Window.partitionBy(*group).orderBy(*order)
    out = rows.withColumn(name, F.row_number().over(window).cast("int"))
    return out.where(F.col(name) <= k) if k is not None else out


def share_of_total(df: DataFrame, value: str, name: str, scale: float = 100.0) -> DataFrame:
    """``scale * value / sum(value)`` over a small, already limited result."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(value) * F.lit(scale), total).cast("double"))


def dashboard_kpis(silver_batched: DataFrame) -> DataFrame:
    """Edits, unique titles (NULL counted), active hosts, stored time points (distinct
    batch and minute pairs) and distinct minutes; all 0 when there are no rows."""
    rows = silver_batched.withColumn("minute", clock.minute_of(F.col("kafka_timestamp")))
    return rows.agg(
        F.count(F.lit(1)).alias("total_edits"),
        F.count_distinct(F.struct("article_title")).alias("unique_articles"),
        F.count_distinct("server_name").alias("active_languages"),
        F.count_distinct("batch_id", "minute").alias("time_points"),
        F.count_distinct("minute").alias("distinct_minutes"),
    )


def has_rows(tables: list[DataFrame]) -> DataFrame:
    """One row: whether any of the tables holds a row (a missing table is empty)."""
    probes = [t.select(F.lit(1).alias("one")).limit(1) for t in tables]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    return union.agg((F.count(F.lit(1)) > 0).alias("has_data"))
