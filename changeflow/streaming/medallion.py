"""The medallion writer: every micro-batch of broker records becomes Bronze, Silver
and the four Gold partial tables, each partitioned by batch id.

A batch counts once all six tables hold it.  Its number is then put into a small file, which
readers look up first and never read beyond, so they see a batch in all tables or in none.
Structured Streaming runs an interrupted batch again with the same id and records, and each
write replaces what the batch wrote before.  A batch that is already finished is passed over.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow import schemas
from changeflow.functions import clock
from changeflow.operators import refine, rollups
from changeflow.sources import lake

TABLES = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, "gold/top_articles": schemas.GOLD_ARTICLES,
          "gold/metrics_by_wiki": schemas.GOLD_NAMESPACES, "gold/edits_by_language": schemas.GOLD_HOSTS,
          "gold/edits_timeseries": schemas.GOLD_MINUTES}


def last_finished(spark: SparkSession, root: str) -> int:
    """The last batch that all tables hold, -1 before the first.  Batches finish in order."""
    return int(lake.read_text_file(spark, f"{root}/finished") or -1)


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch to the six tables below ``root`` and record it as finished."""
    spark = batch.sparkSession
    if batch_id <= last_finished(spark, root) or batch.isEmpty():
        return
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    bronze, silver = refine.decoded(batch), refine.silver_copies(batch).select(*refine.SILVER_ORDER)
    # Whole records are shuffled only if the batch holds copies, which their coordinates tell.
    if not batch.groupBy("topic", "partition", "offset").count().where("count > 1").isEmpty():
        bronze, silver = bronze.distinct(), silver.distinct()
    silver.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = {"bronze": bronze, "silver": silver}
        rows |= {f"gold/{name}": table.partial(silver) for name, table in rollups.GOLD_TABLES.items()}
        for name, table in rows.items():
            # The rows of one batch need no shuffle to come together: they all go to its folder.
            lake.write_partitions(table, f"{root}/{name}", {"batch_id": batch_id})
        lake.write_text_file(spark, f"{root}/finished", str(batch_id))
    finally:
        silver.unpersist()
        batch.unpersist()


def start(records: DataFrame, root: str, checkpoint: str, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start the writer over a streaming source of broker records.  A batch starts every
    ``trigger_seconds``; without it the query takes what is there and stops.  The checkpoint
    keeps offsets, so a restart resumes."""
    lake.claim_root(records.sparkSession, root, checkpoint)
    # Intake counters of each batch, reported in the query's progress events.
    records = records.observe("intake", F.count(F.lit(1)).alias("records"),
                              F.count_if(F.col("value").isNull()).alias("tombstones"))
    writer = (records.writeStream.foreachBatch(lambda batch, number: write_batch(batch, number, root))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds
            else writer.trigger(availableNow=True)).start()


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of TABLES with its ``batch_id``, finished batches only."""
    schema = TABLES[name]
    if "batch_id" not in schema.names:
        schema = type(schema)([*schema, schemas.GOLD_ARTICLES["batch_id"]])
    return lake.scan(spark, f"{root}/{name}", schema).where(F.col("batch_id") <= last_finished(spark, root))


def contents(spark: SparkSession, root: str) -> DataFrame:
    """How many rows stand behind each figure of the tables: table_name, label, detail, records.

    Bronze and Silver give one row each.  The Gold tables are merged over batches and give one
    row per title, per namespace and change type, per host, and per minute."""
    def figures(name: str, rows: DataFrame, label, records, detail=F.lit(None)) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), label.cast("string").alias("label"),
                           detail.cast("string").alias("detail"), F.col(records).cast("long").alias("records"))

    whole = [figures(name, read(spark, root, name).groupBy().count(), F.lit(None), "count") for name in ("bronze", "silver")]
    merged = {name: table.merge(read(spark, root, f"gold/{name}")) for name, table in rollups.GOLD_TABLES.items()}
    minute = F.replace(clock.iso_utc_text(F.col("minute")), F.lit("+00:00"), F.lit("Z"))
    parts = whole + [
        figures("top_articles", merged["top_articles"], F.col("article_title"), "total_edits"),
        figures("metrics_by_wiki", merged["metrics_by_wiki"], F.col("namespace_id"), "event_count", F.col("change_type")),
        figures("edits_by_language", merged["edits_by_language"], F.col("wiki_language"), "edit_count"),
        figures("edits_timeseries", merged["edits_timeseries"], minute, "edits_per_minute")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
