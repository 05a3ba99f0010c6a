"""Jobs that replay the landed topic through Structured Streaming queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import revisions, rollups
from changeflow.session import dataset_root, prepare
from changeflow.sources import tables
from changeflow.streaming import medallion, pages, ranking, windows
from changeflow.streaming.replay import replay

SLICES = 4


def _replay(spark: SparkSession, source: str, name: str, start) -> str:
    """Run ``start(records, tables, checkpoint)`` over the topic, in a folder of this run's own."""
    prepare(spark)
    run = f"{dataset_root(spark, source)}/runs/{name}-{uuid.uuid4().hex[:12]}"
    replay(tables.broker_records(spark, source), f"{run}/topic", SLICES,
           lambda records: start(records, f"{run}/tables", f"{run}/checkpoint"))
    return f"{run}/tables"


def live_article_ranking(spark: SparkSession, source: str) -> DataFrame:
    """The running top ten of titles after the last micro-batch."""
    return ranking.latest_ranking(spark, _replay(spark, source, "ranking", ranking.running_top))


def windowed_edit_counts_watermark(spark: SparkSession, source: str) -> DataFrame:
    """Non-bot changes per one-minute event-time window under a ten-minute watermark; rows
    that arrive after the watermark passed their window are dropped."""
    return windows.final_counts(spark, _replay(spark, source, "windows", windows.run_windowed))


def streamed_article_totals(spark: SparkSession, source: str) -> DataFrame:
    """Article totals merged from what the streaming medallion writer stored."""
    return rollups.ARTICLES.merge(medallion.read(spark, _replay(spark, source, "medallion", medallion.start), "gold/top_articles"))


def live_medallion(spark: SparkSession, source: str) -> DataFrame:
    """What the six tables of the streaming medallion writer hold, figure by figure."""
    return medallion.contents(spark, _replay(spark, source, "medallion", medallion.start))


def page_current_state(spark: SparkSession, source: str) -> DataFrame:
    """Every page's newest known revision, from the table that each micro-batch updated."""
    path = _replay(spark, source, "pages", pages.follow)
    return pages.page_table(spark, path).rows().select(*revisions.PAGE, *revisions.REVISION[:4])
