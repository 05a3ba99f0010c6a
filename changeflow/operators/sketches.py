"""Bounded-memory summaries: distinct-count sketches, quantile sketches and a
mergeable heavy-hitter summary."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from changeflow.operators import serving


def distinct_estimate(df: DataFrame, group: list[str], value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per group."""
    return df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("estimate"))


def quantile_summary(df: DataFrame, group: list[str], value: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles (values present in the data, rank
    error about 1/accuracy) per group."""
    rows = df.where(F.col(value).isNotNull())
    out = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, probs, accuracy).alias("_q"))
    return out.select(*group, "rows", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


SUMMARY_SCHEMA = StructType([StructField("item", StringType()), StructField("counter", LongType())])


def _reduce(counts: dict, capacity: int) -> dict:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest counter and keep
    the counters that stay positive."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {key: n - cut for key, n in counts.items() if n > cut}


def _task_summary(capacity: int):
    def summarise(batches):
        counts: dict = {}
        for batch in batches:
            for key, n in batch["item"].value_counts().items():
                counts[key] = counts.get(key, 0) + int(n)
            if len(counts) > 4 * capacity:
                counts = _reduce(counts, capacity)
        counts = _reduce(counts, capacity)
        if counts:
            yield pd.DataFrame({"item": list(counts), "counter": list(counts.values())})
    return summarise


def heavy_hitters(df: DataFrame, item: str, k: int = 10, capacity: int = 2000) -> DataFrame:
    """Approximate top k non-NULL items by frequency from mergeable Misra-Gries
    summaries (Agarwal et al., "Mergeable Summaries", 2012).

    Every task keeps at most a few times ``capacity`` counters; summaries merge by
    summing counters per item and subtracting the (capacity+1)-th largest sum.  Each
    estimate undercounts its item by at most n / (capacity + 1)."""
    rows = df.where(F.col(item).isNotNull()).select(F.col(item).alias("item"))
    local = rows.mapInPandas(_task_summary(capacity), SUMMARY_SCHEMA)
    merged = local.groupBy("item").agg(F.sum("counter").alias("counter")).checkpoint()
    leaders = merged.orderBy(F.col("counter").desc()).limit(capacity + 1)
    cut = leaders.agg(F.when(F.count(F.lit(1)) > capacity, F.min("counter")).otherwise(F.lit(0))).scalar()
    kept = merged.select("item", (F.col("counter") - cut).alias("estimate")).where(F.col("estimate") > 0)
    order = [F.col("estimate").desc(), F.col("item").asc()]
    return serving.ranked(kept, order, k).select(
        "rank", F.col("item").alias(item), F.col("estimate").cast(DoubleType()).alias("estimate"))


# Ship this module's Python helpers to executors by value, so tasks need not import
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
