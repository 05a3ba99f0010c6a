"""Traffic over time: minute series, gap filling, spikes, sliding and tumbling windows.

Series are indexed by minute, so their size grows with the covered time span rather
than with the number of events.  Even so, nothing here sorts a whole series in one
task: positions are counted per day and offset by the days before, and trailing
baselines are built by an equi-join on target minutes instead of an unpartitioned
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import clock
from changeflow.operators import serving

MINUTE = 60


def minute_counts(silver: DataFrame, name: str = "edits_per_minute") -> DataFrame:
    """Rows per minute of record time; minutes without rows are absent."""
    rows = silver.withColumn("minute", clock.minute_of(F.col("kafka_timestamp")))
    return rows.groupBy("minute").agg(F.count(F.lit(1)).alias(name))


def positions(df: DataFrame, order_col: str, name: str = "rank",
              block_seconds: int = 86400) -> DataFrame:
    """1-based position of each row in ascending ``order_col`` (a timestamp with
    distinct values): row numbers within day blocks plus the rows of earlier days."""
    # The rows are read twice (block sizes, then numbering); a checkpoint keeps the
    # work that made them from running twice.
    blocked = df.checkpoint().withColumn("_blk", clock.floor_time(F.col(order_col), block_seconds))
    per_block = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    within = Window.partitionBy("_blk").orderBy(order_col)
    out = (blocked.join(offsets.select("_blk", "_before"), "_blk")
           .withColumn(name, (F.col("_before") + F.row_number().over(within)).cast("int")))
    return out.drop("_blk", "_before")


def filled_minutes(spark: SparkSession, counts: DataFrame, value: str) -> DataFrame:
    """Every minute from the first to the last present one, missing minutes as 0.
    The minute grid is generated by a distributed range, never in one task."""
    counts = counts.checkpoint()
    bounds = counts.agg(F.min(F.unix_seconds("minute")).alias("lo"),
                        F.max(F.unix_seconds("minute")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], counts.select("minute", F.col(value).cast("long")).schema)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    grid = (spark.range(0, (hi - lo) // MINUTE + 1)
            .select(F.timestamp_seconds(F.lit(lo) + F.col("id") * MINUTE).alias("minute")))
    return (grid.join(counts, "minute", "left")
            .select("minute", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)))


def trailing_spikes(series: DataFrame, value: str = "edits", window: int = 60,
                    sigmas: float = 3.0) -> DataFrame:
    """Minutes whose value exceeds the mean of the ``window`` preceding minutes by
    ``sigmas`` population standard deviations (needs a full window of history)."""
    series = series.checkpoint()
    spread = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(window))).alias("_lag"), "minute", F.col(value).alias("_v"))
    target = spread.select(
        (F.col("minute") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_lag"))).alias("minute"), "_v")
    base = target.groupBy("minute").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_v").alias("baseline_mean"),
        F.stddev_pop("_v").alias("baseline_std"))
    joined = series.join(base.where(F.col("_n") == window), "minute")
    spikes = joined.where(F.col(value) > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    return spikes.select("minute", F.col(value).cast("long").alias(value),
                         F.col("baseline_mean").cast("double"), F.col("baseline_std").cast("double"))


def sliding_top_titles(silver: DataFrame, length: str = "10 minutes", slide: str = "1 minute",
                       k: int = 3) -> DataFrame:
    """The k most changed titles in every sliding window of record time."""
    rows = silver.where(F.col("article_title").isNotNull())
    windowed = rows.groupBy(F.window("kafka_timestamp", length, slide).alias("w"), "article_title").agg(
        F.count(F.lit(1)).alias("edits"))
    flat = windowed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "article_title", "edits")
    order = [F.col("edits").desc(), F.col("article_title").asc()]
    top = serving.ranked_within(flat, ["window_start"], order, k, salt=16, salt_cols=["article_title"])
    return top.select("window_start", "window_end", "rank", "article_title", "edits")


def bursts(silver: DataFrame, length: str = "5 minutes", threshold: int = 20) -> DataFrame:
    """Titles with at least ``threshold`` rows in one tumbling window of record time."""
    rows = silver.where(F.col("article_title").isNotNull())
    counts = rows.groupBy(F.window("kafka_timestamp", length).alias("w"), "article_title").agg(
        F.count(F.lit(1)).alias("edits"))
    return (counts.where(F.col("edits") >= threshold)
            .select(F.col("w.start").alias("window_start"), "article_title", "edits"))
