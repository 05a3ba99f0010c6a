"""Jobs that answer periods of whole hours from stored hourly tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import periods, refine
from changeflow.session import dataset_root, prepare
from changeflow.sources import lake, tables

TITLE_HOURS = "hour bigint, article_title string, edits bigint"
SUMMARIES = "hour bigint, edits bigint, new_titles array<bigint>, new_hosts array<bigint>"


def store_hours(spark: SparkSession, source: str) -> str:
    """Store edits per hour and title, and the summary of each hour.  Returns their folder."""
    prepare(spark)
    path = f"{dataset_root(spark, source)}/gold/hours"
    silver = refine.silver_rows(tables.broker_records(spark, source), ["article_title", "server_name"]).persist(StorageLevel.MEMORY_AND_DISK)
    lake.write_table(periods.hourly_counts(silver, "article_title"), f"{path}/titles")
    titles = lake.scan(spark, f"{path}/titles", TITLE_HOURS)
    lake.write_table(periods.hour_summaries(titles, periods.hourly_counts(silver, "server_name")), f"{path}/summaries")
    silver.unpersist()
    return path


def period_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Edits, active hosts and unique titles of every period, from the stored summaries."""
    return periods.period_kpis(lake.scan(spark, f"{store_hours(spark, source)}/summaries", SUMMARIES))


def period_top_articles(spark: SparkSession, source: str) -> DataFrame:
    """The ten most changed titles of every period, from the stored edits per hour and title."""
    return periods.period_top_titles(lake.scan(spark, f"{store_hours(spark, source)}/titles", TITLE_HOURS))
