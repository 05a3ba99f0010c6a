"""Landed server-sent-event captures read as text, and publishing of admitted events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """SSE capture files split into blocks at blank lines (LF or CRLF line ends):
    ``capture_file`` (the file's path) and ``block`` (without its blank line).
    Blocks of one file keep their order in ``block_index``."""
    raw = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("capture_file"), F.col("value"))
    normal = F.regexp_replace(F.col("value"), "\r\n", "\n")
    blocks = raw.select("capture_file", F.posexplode(F.split(normal, "\n\n")).alias("block_index", "block"))
    return blocks.where(F.length("block") > 0)


def publish_to_folder(records: DataFrame, path: str, topic: str) -> None:
    """Write keyed records in the Kafka record layout (key, value, topic) to a folder, with
    their ``frame_id``: the offline form of publishing to the change topic."""
    out = records.select("frame_id", F.col("record_key").alias("key"), F.col("payload").cast("binary").alias("value"),
                         F.lit(topic).alias("topic"))
    out.write.mode("overwrite").parquet(path)


def kafka_sink_options(brokers: str, topic: str) -> dict[str, str]:
    """Writer options for publishing to Kafka with the producer's delivery settings:
    every replica acknowledges, three retries, at most ten seconds blocked."""
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.block.ms": "10000",
    }


def publish_to_kafka(records: DataFrame, brokers: str, topic: str) -> None:
    """Publish keyed records to a Kafka topic (needs the Spark Kafka connector)."""
    out = records.select(F.col("record_key").alias("key"), F.col("payload").alias("value"))
    out.write.format("kafka").options(**kafka_sink_options(brokers, topic)).save()


def kafka_source_options(brokers: str, topic: str, starting: str = "latest",
                         fail_on_data_loss: bool = False,
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options of the change topic: a first run starts at the latest offset
    and lost offsets are tolerated, as the consumer does by default."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_records(spark: SparkSession, brokers: str, topic: str, **options) -> DataFrame:
    """Broker records as they arrive in Kafka (needs the Spark Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_source_options(brokers, topic, **options)).load()
