"""Jobs on traffic over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import clock
from changeflow.operators import refine, traffic
from changeflow.session import prepare
from changeflow.sources import tables


def _silver(spark: SparkSession, source: str, fields: list[str]) -> DataFrame:
    prepare(spark)
    return refine.silver_rows(tables.broker_records(spark, source), fields)


def host_minute_traffic(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["server_name", "kafka_timestamp"])
    rows = silver.withColumn("minute", clock.minute_of(F.col("kafka_timestamp")))
    return rows.groupBy("server_name", "minute").agg(F.count(F.lit(1)).alias("edits"))


def hourly_namespace_traffic(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["namespace_id", "kafka_timestamp"])
    rows = silver.withColumn("hour", clock.hour_of(F.col("kafka_timestamp")))
    return rows.groupBy("hour", "namespace_id").agg(F.count(F.lit(1)).alias("edits"))


def minute_traffic_by_type(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["change_type", "kafka_timestamp"])
    rows = silver.withColumn("minute", clock.minute_of(F.col("kafka_timestamp")))
    return rows.groupBy("minute", "change_type").agg(F.count(F.lit(1)).alias("edits"))


def new_pages_by_host_hour(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["change_type", "server_name", "event_timestamp"])
    rows = silver.where((F.col("change_type") == "new") & F.col("server_name").isNotNull()
                        & F.col("event_timestamp").isNotNull())
    hour = clock.hour_of(clock.epoch_seconds_time(F.col("event_timestamp")))
    rows = rows.select("server_name", hour.alias("hour")).where("hour IS NOT NULL")  # times out of range
    return rows.groupBy("server_name", "hour").agg(F.count(F.lit(1)).alias("new_pages"))


def event_time_minute_counts(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["event_timestamp"]).where(F.col("event_timestamp").isNotNull())
    minute = clock.minute_of(clock.epoch_seconds_time(F.col("event_timestamp")))
    rows = silver.select(minute.alias("minute")).where("minute IS NOT NULL")  # times out of range
    return rows.groupBy("minute").agg(F.count(F.lit(1)).alias("edits"))


def traffic_series(spark: SparkSession, source: str) -> DataFrame:
    """Non-bot changes per minute of record time, in time order, gaps not filled."""
    counts = traffic.minute_counts(_silver(spark, source, ["kafka_timestamp"]))
    return traffic.positions(counts, "minute").select("rank", "minute", "edits_per_minute")


def traffic_series_filled(spark: SparkSession, source: str) -> DataFrame:
    counts = traffic.minute_counts(_silver(spark, source, ["kafka_timestamp"]))
    return traffic.filled_minutes(spark, counts, "edits_per_minute")


def traffic_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Minutes above their trailing hour's mean by three standard deviations."""
    counts = traffic.minute_counts(_silver(spark, source, ["kafka_timestamp"]), "edits")
    series = traffic.filled_minutes(spark, counts, "edits")
    return traffic.trailing_spikes(series, "edits")


def sliding_hot_articles(spark: SparkSession, source: str) -> DataFrame:
    return traffic.sliding_top_titles(_silver(spark, source, ["article_title", "kafka_timestamp"]))


def burst_articles(spark: SparkSession, source: str) -> DataFrame:
    return traffic.bursts(_silver(spark, source, ["article_title", "kafka_timestamp"]))
