"""The streaming consumer's checkpoint logs: per-batch reports, latency, lag and
where a restart resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators import batches, intervals


def batch_report(records_flagged: DataFrame, offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Per logged batch: records read, Silver rows, bot rows, emptiness and commit.
    ``records_flagged`` holds one row per record with boolean ``is_silver``/``is_bot``."""
    assigned = batches.assign_batches(records_flagged, offsets)
    per_batch = assigned.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_silver").alias("silver_rows"),
        F.count_if("is_bot").alias("bot_rows"))
    ids = offsets.select("batch_id").distinct()
    committed = commits.select("batch_id", F.lit(True).alias("committed")).distinct()
    out = ids.join(per_batch, "batch_id", "left").join(committed, "batch_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_id", F.coalesce("records", zero).alias("records"),
        F.coalesce("silver_rows", zero).alias("silver_rows"), F.coalesce("bot_rows", zero).alias("bot_rows"),
        (F.coalesce("records", zero) == 0).alias("empty"),
        F.coalesce("committed", F.lit(False)).alias("committed"))


def batch_latency(records: DataFrame, offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Per logged batch: planned and commit time, the delay in whole milliseconds and
    records moved per second."""
    assigned = batches.assign_batches(records, offsets)
    counts = assigned.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    planned = batches.batch_ids(offsets)
    done = commits.groupBy("batch_id").agg(F.min("committed_at").alias("committed_at"))
    out = planned.join(done, "batch_id", "left").join(counts, "batch_id", "left")
    delay = F.floor((F.unix_micros("committed_at") - F.unix_micros("planned_at")) / 1000).cast("long")
    out = out.withColumn("commit_delay_ms", delay).withColumn(
        "records", F.coalesce(F.col("records"), F.lit(0)).cast("long"))
    rps = F.when(F.col("commit_delay_ms") != 0, F.col("records") * 1000.0 / F.col("commit_delay_ms"))
    return out.select("batch_id", "planned_at", "committed_at", "commit_delay_ms", "records",
                      rps.cast("double").alias("records_per_second"))


def partition_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per logged (batch, topic, partition): records already published (timestamp at
    or before the batch's planning time) at offsets the batch left for later.

    A record was left by the batches before the one that read it, from the first that was
    planned after the record was published.  That is a run of successive batches, which two
    marks describe, and lag is their prefix sum over a partition's batches.  A batch inside a
    run that was planned out of order, before the record was published, is corrected
    afterwards.  Records are first counted by reading batch and planning time, so none meets
    batch after batch."""
    part = ["topic", "kafka_partition"]
    planned = batches.batch_ids(offsets).select("batch_id", F.unix_micros("planned_at").alias("_time"))
    # One row per batch: its planning times in order, each with the span of time since the last.
    times = planned.select("_time").distinct().select(
        "_time", F.row_number().over(Window.orderBy("_time")).alias("_rank"),
        (F.coalesce(F.lag("_time").over(Window.orderBy("_time")), F.lit(-(1 << 61))) + 1).alias("_from"), (F.col("_time") + 1).alias("_to"))
    log = batches.offset_ranges(offsets).select("batch_id", *part, "end_offset").distinct()
    order = Window.partitionBy(*part).orderBy("batch_id")
    rows = (log.join(planned, "batch_id").join(times.select("_time", "_rank"), "_time")
            .withColumn("_idx", F.row_number().over(order)).withColumn("_peak", F.max("_rank").over(order))
            .select("batch_id", *part, "end_offset", "_idx", "_rank", "_peak", F.coalesce(F.lag("_peak").over(order), F.lit(0)).alias("_before")).checkpoint())

    read = batches.assign_batches(records, offsets).withColumnRenamed("kafka_topic", "topic").join(rows.select(*part, "batch_id", "_idx"), [*part, "batch_id"])
    # _rank of a record is that of the first planning time at or after it.
    read = read.select(*part, F.col("_idx").alias("_reader"), F.unix_micros("kafka_timestamp").alias("_ts"))
    read = (intervals.interval_join(read, F.col("_ts"), times.select("_rank", "_from", "_to"), "_from", "_to")
            .groupBy(*part, "_reader", "_rank").agg(F.count(F.lit(1)).alias("_n")).checkpoint())

    first = rows.where("_peak > _before").select(*part, F.col("_idx").alias("_first"), F.explode(F.sequence(F.col("_before") + 1, F.col("_peak"))).alias("_rank"))
    runs = read.join(first, [*part, "_rank"]).where("_first < _reader")
    marks = (runs.select(*part, F.inline(F.array(F.struct(F.col("_first").alias("_idx"), F.col("_n").alias("_d")),
                                                 F.struct(F.col("_reader").alias("_idx"), (-F.col("_n")).alias("_d")))))
             .groupBy(*part, "_idx").agg(F.sum("_d").alias("_d")))
    early = rows.where("_rank < _peak").select(*part, "_idx", F.explode(F.sequence(F.col("_rank") + 1, F.col("_peak"))).alias("_rank"))
    wrong = early.join(read, [*part, "_rank"]).where("_reader > _idx").groupBy(*part, "_idx").agg(F.sum("_n").alias("_wrong"))

    none = F.lit(0)
    so_far = F.sum(F.coalesce("_d", none)).over(Window.partitionBy(*part).orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = rows.join(marks, [*part, "_idx"], "left").withColumn("_lag", so_far).join(wrong, [*part, "_idx"], "left")
    return out.select("batch_id", *part, "end_offset", (F.col("_lag") - F.coalesce("_wrong", none)).cast("long").alias("lag_records"))


def resume_plan(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Per logged topic partition, the batch a restart runs first and its offsets:
    an uncommitted last batch is replayed with its logged range; otherwise a new
    batch starts where the last one ended."""
    log = batches.offset_ranges(offsets)
    latest = log.agg(F.max("batch_id")).scalar()
    done = commits.where(F.col("batch_id") == latest).agg(F.count(F.lit(1)) > 0).scalar()
    parts = log.select("topic", "kafka_partition").distinct()
    last_rows = log.where(F.col("batch_id") == latest).select(
        "topic", "kafka_partition", "start_offset", "end_offset")
    # A partition missing from the last batch resumes where its own log ends.
    ends = log.groupBy("topic", "kafka_partition").agg(F.max_by("end_offset", "batch_id").alias("_end"))
    out = parts.join(last_rows, ["topic", "kafka_partition"], "left").join(ends, ["topic", "kafka_partition"])
    return out.select(
        "topic", "kafka_partition",
        F.when(done, latest + 1).otherwise(latest).cast("long").alias("batch_id"),
        F.when(done, F.coalesce("end_offset", "_end"))
        .otherwise(F.coalesce("start_offset", "_end")).alias("start_offset"),
        F.when(done, F.lit(None).cast("long")).otherwise(F.coalesce("end_offset", "_end")).alias("end_offset"),
        (~done).alias("replay"))
