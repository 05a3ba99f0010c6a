"""Jobs over landed feed captures: payload extraction and admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import admission, rollups
from changeflow.session import dataset_root, prepare
from changeflow.sources import feed as feed_source, lake, tables
from changeflow.streaming import captures, medallion

TOPIC = "rc-changes"


def _frames(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return tables.feed_frames(spark, source)


def capture_payloads(spark: SparkSession, source: str) -> DataFrame:
    return admission.payloads(_frames(spark, source)).select("frame_id", "received_at", "payload", "heartbeat")


def admission_rejects(spark: SparkSession, source: str) -> DataFrame:
    return admission.rejects(admission.decided(_frames(spark, source)))


def admission_counts(spark: SparkSession, source: str) -> DataFrame:
    return admission.counts(admission.decided(_frames(spark, source)))


def _admit(spark: SparkSession, frames: DataFrame, root: str, now: Column | None) -> DataFrame:
    """Admit frames and store below ``root`` what was rejected and why, the running counts, and
    the accepted events in the topic's record layout.  Returns the decisions."""
    decisions = admission.decided(frames).checkpoint()
    lake.write_table(admission.rejects(decisions), f"{root}/rejects")
    lake.write_table(admission.running_counts(decisions), f"{root}/running_counts")
    feed_source.publish_to_folder(admission.stamped(decisions, now), f"{root}/published", TOPIC)
    return decisions


def feed_admission(spark: SparkSession, source: str, now: Column | None = None) -> DataFrame:
    """Admit every landed frame: heartbeats are skipped uncounted, rejects are quarantined with
    their reason, accepted events are stamped, keyed by title and published to a folder, and
    running counts are kept.  Returns the published records."""
    root = f"{dataset_root(spark, source)}/admission"
    _admit(spark, _frames(spark, source), root, now)
    return spark.read.parquet(f"{root}/published").select("frame_id", F.col("key").alias("record_key"),
                                                          F.col("value").cast("string").alias("payload"))


def admit_capture_files(spark: SparkSession, capture_path: str, output: str,
                        now: Column | None = None) -> DataFrame:
    """The same for capture files read as text (a folder or glob of landed files), stored below
    ``output``.  Blocks keep their order within a file; their frame id is the block's position.
    Returns the counts per file."""
    prepare(spark)
    blocks = feed_source.read_capture_files(spark, capture_path)
    frames = blocks.select(F.col("block_index").cast("long").alias("frame_id"), "capture_file",
                           F.lit(None).cast("timestamp").alias("received_at"), "block")
    return admission.counts(_admit(spark, frames, output, now))


def captures_to_gold(spark: SparkSession, source: str) -> DataFrame:
    """Take all landed captures that were not taken yet through the medallion tables, and merge
    the namespace metrics of everything taken so far."""
    frames, root = _frames(spark, source), f"{dataset_root(spark, source)}/captures"
    captures.take(frames, root)
    return rollups.NAMESPACES.merge(medallion.read(spark, root, "gold/metrics_by_wiki"))
