"""Readers of the landed tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow import schemas


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def broker_records(spark: SparkSession, directory: str) -> DataFrame:
    """Records of the change topic, in the Kafka record schema."""
    return read_table(spark, table_path(directory, "broker_records"), schemas.BROKER_RECORD)


def feed_frames(spark: SparkSession, directory: str) -> DataFrame:
    """Server-sent-event blocks landed by feed collectors."""
    return read_table(spark, table_path(directory, "feed_frames"), schemas.FEED_FRAME)


def batch_offsets(spark: SparkSession, directory: str) -> DataFrame:
    """The streaming consumer's offsets log: one row per batch and partition."""
    return read_table(spark, table_path(directory, "batch_offsets"), schemas.BATCH_OFFSETS)


def batch_commits(spark: SparkSession, directory: str) -> DataFrame:
    """The streaming consumer's commit log: one row per committed batch."""
    return read_table(spark, table_path(directory, "batch_commits"), schemas.BATCH_COMMITS)


def gold_host_history(spark: SparkSession, directory: str) -> DataFrame:
    """Host partials that an earlier run stored, batches that ran again included."""
    return read_table(spark, table_path(directory, "gold_host_history"), schemas.HOST_HISTORY)
