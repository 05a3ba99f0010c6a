"""Landed feed captures through the medallion tables, without a broker.

Capture files are cut into batches.  Which file belongs to which batch is stored before the
first batch runs.  A run that breaks off leaves the rest to the next one, which takes the same
batches, and files that were taken once are never taken again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators import admission
from changeflow.sources import lake
from changeflow.streaming import medallion

TAKEN = "capture_file string, batch_id bigint"
#: Files of one batch; a file holds ten minutes of one collector.
FILES = 1000


def plan_batches(frames: DataFrame, root: str, files: int) -> DataFrame:
    """Store the batches of capture files that have none yet.  Returns the whole plan."""
    spark = frames.sparkSession
    known = lake.scan(spark, f"{root}/taken", TAKEN)
    last = known.agg(F.max("batch_id")).first()[0]
    new = frames.select("capture_file").distinct().join(known, "capture_file", "left_anti")
    # One short row per file.  Neighbours by name share a batch, so it reads few row groups.
    place = F.row_number().over(Window.orderBy("capture_file")) - 1
    number = F.floor(place / files) + F.lit(0 if last is None else last + 1)
    lake.write_partitions(new.select("capture_file", number.cast("long").alias("batch_id")).checkpoint(), f"{root}/taken", ["batch_id"])
    return lake.scan(spark, f"{root}/taken", TAKEN)


def take(frames: DataFrame, root: str, files: int = FILES) -> None:
    """Admit the frames of all new capture files and write them to the medallion tables below
    ``root``; rejected payloads go to ``root/rejects`` with their reason.

    Every frame is a record of its own, numbered by its id and timed by its arrival."""
    spark = frames.sparkSession
    plan = plan_batches(frames, root, files)
    waiting = plan.where(F.col("batch_id") > medallion.last_finished(spark, root)).select("batch_id").distinct()
    for batch in sorted(r.batch_id for r in waiting.collect()):
        names = [r.capture_file for r in plan.where(F.col("batch_id") == batch).collect()]
        decisions = admission.decided(frames.where(F.col("capture_file").isin(names))).checkpoint()
        lake.write_partitions(admission.rejects(decisions).withColumn("batch_id", F.lit(batch)), f"{root}/rejects", ["batch_id"])
        records = admission.stamped(decisions, keep=["received_at"]).select(
            F.col("record_key").alias("key"), F.col("payload").cast("binary").alias("value"), F.lit("captures").alias("topic"),
            F.lit(0).alias("partition"), F.col("frame_id").alias("offset"), F.col("received_at").alias("timestamp"))
        medallion.write_batch(records, batch, root)
