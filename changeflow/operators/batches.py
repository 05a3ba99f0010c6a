"""Map topic records to the micro-batches of the consumer's offsets log.

A record belongs to the batch whose logged range [start_offset, end_offset) holds its
offset in its topic and partition.  The lookup is the bucketed interval join: no partition
of the topic ever lands in a single task, and a batch that catches up on billions of
offsets costs no more than a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import intervals


def offset_ranges(offsets: DataFrame) -> DataFrame:
    """The offsets log with repeated rows (re-planned batches) counted once."""
    return offsets.select("batch_id", "topic", "kafka_partition", "start_offset",
                          "end_offset", "planned_at").distinct()


def assign_batches(rows: DataFrame, offsets: DataFrame, topic: str = "kafka_topic",
                   partition: str = "kafka_partition", offset: str = "kafka_offset") -> DataFrame:
    """``rows`` with the ``batch_id`` that read each of them; rows outside every
    logged range are dropped."""
    ranges = offsets.select("batch_id", F.col("topic").alias("_r_topic"), F.col("kafka_partition").alias("_r_partition"),
                            F.col("start_offset").alias("_r_start"), F.col("end_offset").alias("_r_end")).distinct()
    found = intervals.interval_join(rows, F.col(offset), ranges, "_r_start", "_r_end",
                                    [(topic, "_r_topic"), (partition, "_r_partition")])
    return found.select(*rows.columns, "batch_id")


def batch_ids(offsets: DataFrame) -> DataFrame:
    """Distinct batch ids of the log with their earliest planning time."""
    return offsets.groupBy("batch_id").agg(F.min("planned_at").alias("planned_at"))
