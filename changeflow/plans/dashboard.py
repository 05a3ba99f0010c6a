"""The dashboard page, answered from stored Gold tables instead of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions import clock
from changeflow.operators import rollups, serving, traffic
from changeflow.plans import gold
from changeflow.sources import lake, tables
from changeflow.streaming import medallion

PAGE_TABLES = ["top_articles", "edits_by_language", "edits_timeseries"]


def _figures(section: str, rows: DataFrame, position: str, label, value: str) -> DataFrame:
    return rows.select(F.lit(section).alias("section"), F.col(position).cast("int").alias("position"),
                       label.alias("label"), F.col(value).cast("long").alias("value"))


def page(articles: DataFrame, hosts: DataFrame, minutes: DataFrame) -> DataFrame:
    """All figures of the page from the Gold partials of the same batches: one row per
    section (kpi, top_articles, top_languages, traffic) and position.  No partials, no rows."""
    titles, names = rollups.ARTICLES.merge(articles), rollups.HOSTS.merge(hosts)
    series = traffic.positions(rollups.MINUTES.merge(minutes), "minute")
    kpis = ["total_edits", "unique_articles", "active_languages", "time_points"]
    none, count = F.lit(0).cast("long"), F.count(F.lit(1))
    parts = (titles.agg(F.sum("total_edits"), count, none, none).toDF(*kpis)
             .unionAll(names.agg(none, none, count, none).toDF(*kpis))
             .unionAll(minutes.agg(none, none, none, count).toDF(*kpis)))
    totals = parts.agg(*(F.sum(k).alias(k) for k in kpis)).where(F.greatest(*(F.coalesce(k, none) for k in kpis)) > 0)
    kpi = totals.select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("position"), F.lit(k).alias("name"), F.coalesce(k, none).alias("value"))
        for i, k in enumerate(kpis, 1)))))
    top_titles = serving.ranked(titles, [F.col("total_edits").desc(), F.col("article_title").asc_nulls_last()], 10)
    top_names = serving.ranked(names, [F.col("edit_count").desc(), F.col("wiki_language").asc()], 20)
    minute = F.replace(clock.iso_utc_text(F.col("minute")), F.lit("+00:00"), F.lit("Z"))
    return (_figures("kpi", kpi, "position", F.col("name"), "value")
            .unionAll(_figures("top_articles", top_titles, "rank", F.col("article_title"), "total_edits"))
            .unionAll(_figures("top_languages", top_names, "rank", F.col("wiki_language"), "edit_count"))
            .unionAll(_figures("traffic", series, "rank", minute, "edits_per_minute")))


def stored_page(spark: SparkSession, source: str) -> DataFrame:
    """The page from the Gold tables as they are stored.  Only committed batches count: a batch
    commits after all its tables are written, so every figure shows the same state."""
    done = tables.batch_commits(spark, source).select("batch_id").distinct()
    articles = gold.read_article_partials(spark, gold.gold_path(spark, source, "top_articles"))
    hosts = lake.scan(spark, gold.gold_path(spark, source, "edits_by_language"), schemas.GOLD_HOSTS)
    minutes = lake.scan(spark, gold.gold_path(spark, source, "edits_timeseries"), schemas.GOLD_MINUTES)
    return page(*(table.join(done, "batch_id", "left_semi") for table in (articles, hosts, minutes)))


def live_page(spark: SparkSession, root: str) -> DataFrame:
    """The page from the tables that the streaming medallion writer keeps below ``root``."""
    return page(*(medallion.read(spark, root, f"gold/{name}") for name in PAGE_TABLES))


def dashboard_page(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the three Gold tables that the page reads, then answer it from them."""
    for built in gold.build_partials(spark, source, PAGE_TABLES).values():
        built.unpersist()
    return stored_page(spark, source)
