"""A running top-k of titles kept by a stateful streaming aggregation.

Counts per title live in the checkpointed state store, so they survive restarts.  A
micro-batch emits only the titles that it changed.  Counts never fall, so the new top k lies
among these and the old top k, and no batch looks at all titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import refine, serving
from changeflow.sources import lake

RANKING = "rank int, article_title string, total_edits bigint, batch_id bigint"


def title_counts(records: DataFrame) -> DataFrame:
    """Running Silver rows per title (NULL a group) of a streaming source."""
    events = refine.parsed_events(records, ["article_title"])
    silver = events.where(refine.is_event(F.col("value_kind")) & refine.is_human(F.col("bot")))
    return silver.groupBy("article_title").agg(F.count(F.lit(1)).alias("total_edits"))


def latest_ranking(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The ranking as of the last batch, or of the last one before ``before``."""
    table = lake.scan(spark, path, RANKING)
    if before is not None:
        table = table.where(F.col("batch_id") < before)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).select("rank", "article_title", "total_edits")


def write_ranking(changed: DataFrame, batch_id: int, path: str, k: int) -> None:
    """Merge the titles that a batch changed, with their new totals, into the top k before it."""
    changed = changed.select("article_title", "total_edits")
    earlier = latest_ranking(changed.sparkSession, path, batch_id).select("article_title", "total_edits")
    # A title in both has grown since, so the greater total is the new one.
    totals = changed.unionAll(earlier).groupBy("article_title").agg(F.max("total_edits").alias("total_edits"))
    top = serving.ranked(totals, [F.col("total_edits").desc(), F.col("article_title").asc_nulls_last()], k)
    lake.write_partitions(top.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def running_top(records: DataFrame, path: str, checkpoint: str, k: int = 10) -> StreamingQuery:
    """Take what the source holds, updating the ranking table after every micro-batch."""
    return (title_counts(records).writeStream.outputMode("update")
            .foreachBatch(lambda changed, number: write_ranking(changed, number, path, k))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
