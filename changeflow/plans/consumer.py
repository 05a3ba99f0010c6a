"""Jobs over the streaming consumer's offsets and commit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import consumer, refine
from changeflow.session import prepare
from changeflow.sources import tables


def _records(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return tables.broker_records(spark, source)


def _distinct_coordinates(spark: SparkSession, source: str) -> DataFrame:
    recs = _records(spark, source).select(
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"))
    return recs.distinct()


def batch_report(spark: SparkSession, source: str) -> DataFrame:
    events = refine.parsed_events(_records(spark, source), [])
    flagged = events.select(
        *refine.COORDINATES,
        (refine.is_event(F.col("value_kind")) & refine.is_human(F.col("bot"))).alias("is_silver"),
        F.coalesce(F.col("bot") == F.lit(True), F.lit(False)).alias("is_bot")).distinct()
    return consumer.batch_report(flagged, tables.batch_offsets(spark, source), tables.batch_commits(spark, source))


def batch_latency(spark: SparkSession, source: str) -> DataFrame:
    return consumer.batch_latency(_distinct_coordinates(spark, source), tables.batch_offsets(spark, source),
                                  tables.batch_commits(spark, source))


def partition_lag(spark: SparkSession, source: str) -> DataFrame:
    return consumer.partition_lag(_distinct_coordinates(spark, source), tables.batch_offsets(spark, source))


def resume_after_stop(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return consumer.resume_plan(tables.batch_offsets(spark, source), tables.batch_commits(spark, source))
