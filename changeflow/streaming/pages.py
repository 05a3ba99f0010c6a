"""Each page's newest known revision, kept by merging every micro-batch into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import revisions
from changeflow.sources.merged import MergedTable

PAGES = ("server_name string, article_title string, revision bigint, text_size bigint, editor_name string, "
         "event_timestamp bigint, kafka_topic string, kafka_partition int, kafka_offset bigint")


def page_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, PAGES, revisions.newest)


def follow(records: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Take what the source holds and merge every micro-batch into the page table at ``path``."""
    table = page_table(records.sparkSession, path)
    return (records.writeStream.foreachBatch(lambda batch, number: table.add(revisions.page_revisions(batch), number))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
