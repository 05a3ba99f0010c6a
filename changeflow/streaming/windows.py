"""Event-time windows under a watermark.

Changes are counted per one-minute window of their own event time.  The watermark
trails the latest event time seen by ten minutes; a row whose event time is older
than the watermark when its micro-batch runs is dropped, which bounds the state the
aggregation keeps.  Updated windows are written after every batch, so windows still
open when the query stops are reported with their counts so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions import clock
from changeflow.operators import refine
from changeflow.sources import lake


def windowed_counts(records: DataFrame, length: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    events = refine.parsed_events(records, ["event_timestamp"])
    silver = events.where(refine.is_event(F.col("value_kind")) & refine.is_human(F.col("bot")))
    timed = silver.withColumn("event_time", clock.epoch_seconds_time(F.col("event_timestamp"))) \
        .where(F.col("event_time").isNotNull())
    counts = (timed.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", length).alias("w")).agg(F.count(F.lit(1)).alias("edits")))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "edits")


def run_windowed(records: DataFrame, path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    def write(df: DataFrame, batch_id: int) -> None:
        lake.write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])
    return (windowed_counts(records, **kwargs).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def final_counts(spark: SparkSession, path: str) -> DataFrame:
    """Each window's count from the last batch that updated it."""
    table = lake.scan(spark, path, "window_start timestamp, window_end timestamp, edits bigint, batch_id bigint")
    latest = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return (table.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
            .select("window_start", "window_end", "edits"))
