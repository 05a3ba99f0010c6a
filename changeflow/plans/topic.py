"""Jobs over the landed topic: Bronze, Silver, quarantine and topic checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions import clock
from changeflow.operators import quality, refine
from changeflow.session import dataset_root, prepare
from changeflow.sources import lake, tables


def _records(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return tables.broker_records(spark, source)


def bronze_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Land every topic record, unparsed, in the Bronze table (partitioned by topic
    and partition) and return the table as written."""
    path = f"{dataset_root(spark, source)}/bronze"
    bronze = refine.bronze_events(_records(spark, source))
    lake.write_table(bronze, path, ["kafka_topic", "kafka_partition"])
    return lake.scan(spark, path, schemas.BRONZE).select(*[f.name for f in schemas.BRONZE])


def silver_refine(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the non-bot change events into the twenty-column Silver table."""
    path = f"{dataset_root(spark, source)}/silver_all"
    silver = refine.silver_events(_records(spark, source))
    lake.write_table(silver, path, ["kafka_topic", "kafka_partition"])
    return lake.scan(spark, path, schemas.SILVER).select(*refine.SILVER_ORDER)


def corrupt_records(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine records whose value is not a well-typed change event."""
    path = f"{dataset_root(spark, source)}/quarantine_records"
    bad = quality.corrupt_records(_records(spark, source))
    lake.write_table(bad, path)
    return spark.read.parquet(path).select("kafka_topic", "kafka_partition", "kafka_offset",
                                           "raw_json", "reason")


def partition_summary(spark: SparkSession, source: str) -> DataFrame:
    return quality.partition_summary(_records(spark, source))


def hot_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.hot_keys(_records(spark, source))


def duplicate_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_deliveries(_records(spark, source))


def schema_drift_fields(spark: SparkSession, source: str) -> DataFrame:
    return quality.schema_drift_fields(_records(spark, source))


def title_variants(spark: SparkSession, source: str) -> DataFrame:
    silver = refine.silver_rows(_records(spark, source), ["server_name", "article_title"])
    return quality.title_variants(silver)


def dedupe_events(spark: SparkSession, source: str) -> DataFrame:
    """Silver rows keeping the first delivery (smallest partition, offset) of each
    non-NULL (server_name, event_id); rows missing either key are all kept."""
    # The first of a group is one row, so copies of a record need no step of their own.
    silver = refine.silver_copies(_records(spark, source))
    # Rows missing either key form groups of their own (keyed by their coordinates),
    # so they are all kept and never gather in one window partition.
    keyed = F.col("server_name").isNotNull() & F.col("event_id").isNotNull()
    group = [F.when(keyed, F.col("server_name")), F.when(keyed, F.col("event_id")),
             F.when(~keyed, F.col("kafka_topic")), F.when(~keyed, F.col("kafka_partition")), F.when(~keyed, F.col("kafka_offset"))]
    first = Window.partitionBy(*group).orderBy("kafka_partition", "kafka_offset")
    kept = silver.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return kept.select(*refine.SILVER_ORDER)


def ingestion_latency(spark: SparkSession, source: str) -> DataFrame:
    silver = refine.silver_rows(_records(spark, source), ["ingestion_timestamp", "event_timestamp"])
    return silver.select("kafka_topic", "kafka_partition", "kafka_offset",
                         clock.latency_micros(F.col("ingestion_timestamp"),
                                              F.col("event_timestamp")).alias("latency_us"))


def late_events(spark: SparkSession, source: str, threshold_us: int = 600_000_000) -> DataFrame:
    """Non-bot changes that reached the topic more than ten minutes after their time."""
    silver = refine.silver_rows(_records(spark, source),
                                ["server_name", "article_title", "event_timestamp"])
    lateness = F.try_subtract(F.unix_micros("kafka_timestamp"),
                              F.try_multiply(F.col("event_timestamp"), F.lit(clock.MICROS_PER_SECOND)))
    out = silver.withColumn("lateness_us", lateness)
    return (out.where(F.col("event_timestamp").isNotNull() & (F.col("lateness_us") > threshold_us))
            .select("kafka_topic", "kafka_partition", "kafka_offset", "server_name",
                    "article_title", "event_timestamp", "kafka_timestamp", "lateness_us"))
