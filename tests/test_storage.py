"""Gold storage: compaction keeps merged totals, backfill rewrites only its range."""

import os

from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.operators import rollups
from changeflow.plans import gold
from changeflow.sources import lake


def totals(df):
    return {r.article_title: r.total_edits for r in rollups.ARTICLES.merge(df).collect()}


def test_compaction_preserves_totals(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    before = gold.article_totals(spark, folder)
    after = gold.gold_compaction(spark, folder, cutoff=100)
    assert after.where(F.col("batch_id") < 100).count() == 0
    assert totals(after) == {r.article_title: r.total_edits for r in before.collect()}


def test_scan_of_missing_table_is_empty(spark, scratch):
    assert lake.scan(spark, f"{scratch}/nothing", schemas.GOLD_ARTICLES).count() == 0
    assert gold.has_gold_data(spark, f"{scratch}/nothing").first().has_data is False


def test_backfill_rewrites_only_its_range(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    first = sorted(map(tuple, gold.gold_backfill(spark, folder, 10, 20).collect()), key=str)
    again = sorted(map(tuple, gold.gold_backfill(spark, folder, 10, 20).collect()), key=str)
    assert first == again
    gold.gold_backfill(spark, folder, 30, 31)
    root = gold.dataset_root(spark, folder)
    stored = lake.scan(spark, f"{root}/gold/top_articles", schemas.GOLD_ARTICLES)
    ids = {r.batch_id for r in stored.select("batch_id").distinct().collect()}
    assert set(range(10, 21)) <= ids and {30, 31} <= ids
    full = gold.gold_article_partials(spark, folder).where(F.col("batch_id").between(10, 20))
    assert sorted(map(tuple, full.collect()), key=str) == first


def test_backfill_replaces_what_other_jobs_wrote(spark, scratch):
    """A batch whose only record became a bot edit loses its rows, also after a compaction."""
    def land(bots):
        rows = [(b"A", ('{"title": "A", "bot": %s}' % bot).encode(), "t", 0, i) for i, bot in enumerate(bots)]
        records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
        records.withColumn("timestamp", F.timestamp_seconds("offset")).write.mode("overwrite").parquet(f"{scratch}/broker_records.parquet")

    log = spark.range(3).select(F.col("id").alias("batch_id"), F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"),
                                F.col("id").alias("start_offset"), (F.col("id") + 1).alias("end_offset"),
                                F.timestamp_seconds("id").alias("planned_at"))
    log.write.parquet(f"{scratch}/batch_offsets.parquet")
    land(["false"] * 3)
    assert gold.gold_compaction(spark, scratch, cutoff=1).count() == 2
    land(["false", "true", "false"])
    assert gold.gold_backfill(spark, scratch, 1, 1).count() == 0
    left = gold.read_article_partials(spark, gold.gold_path(spark, scratch, "top_articles"))
    assert sorted(r.batch_id for r in left.collect()) == [0, 2]


def test_batch_split_over_tasks_keeps_every_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_TASK", 10)
    rows = spark.range(200).select("id", F.when(F.col("id") < 150, 0).otherwise(F.col("id")).cast("bigint").alias("batch_id"))
    lake.write_batches(rows, f"{scratch}/table")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/table").select("id", F.col("batch_id").cast("bigint")).collect())) == sorted(map(tuple, rows.collect()))
    assert len([f for f in os.listdir(f"{scratch}/table/batch_id=0") if f.endswith(".parquet")]) > 1
