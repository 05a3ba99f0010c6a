"""Replay a landed topic through a streaming query.

A landed table can hold copies of the same record; the topic a consumer reads has each
(topic, partition, offset) once.  Replay rebuilds that topic and delivers it in slices of
record time.  Each slice is written by many tasks and read as one micro-batch.  The query
stops after each slice and resumes from its checkpoint for the next, as after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow import schemas
from changeflow.sources import lake


def topic_records(records: DataFrame) -> DataFrame:
    """The topic as a consumer reads it: one row per record."""
    return records.select(*[f.name for f in schemas.BROKER_RECORD]).distinct()


def incoming_files(spark: SparkSession, path: str) -> DataFrame:
    """Broker records of the Parquet files that arrive in a folder, as a streaming source."""
    return spark.readStream.schema(schemas.BROKER_RECORD).parquet(path)


def replay(records: DataFrame, path: str, slices: int, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Deliver ``records`` in ``slices`` equal spans of record time to the query that ``start``
    starts over its source.  ``start`` must drain what is there and stop.  The copy of the
    topic below ``path``, a new folder, is removed in the end."""
    spark = records.sparkSession
    topic = topic_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        micros = F.unix_micros("timestamp")
        low, high = topic.agg(F.min(micros), F.max(micros)).first()
        step = ((high or 0) - (low or 0)) // slices + 1
        for k in range(slices if low is not None else 0):
            topic.where(F.floor((micros - low) / step) == k).write.mode("append").parquet(path)
            start(incoming_files(spark, path)).awaitTermination()
    finally:
        topic.unpersist()
        lake.remove(spark, path)
