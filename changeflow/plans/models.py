"""Jobs that learn from the topic: bot classification, traffic forecasting, page suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import models, refine, suggestions
from changeflow.session import prepare
from changeflow.sources import tables

EDITOR_FIELDS = ["editor_name", "change_type", "namespace_id", "article_title", "edit_summary",
                 "event_timestamp", "is_minor_edit", "is_patrolled", "size_change", "revision_after",
                 "server_name"]


def bot_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Score editors as bots from behaviour, trained on the events' own bot flags;
    about 30% of editors are held out of training."""
    prepare(spark)
    events = refine.parsed_events(tables.broker_records(spark, source), EDITOR_FIELDS)
    objects = events.where(F.col("value_kind") == "object").select(
        *refine.COORDINATES, *EDITOR_FIELDS, "bot").distinct()
    return models.bot_classifier(objects)


def traffic_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Non-bot changes per minute forecast for the hour after the last minute."""
    prepare(spark)
    silver = refine.silver_rows(tables.broker_records(spark, source), ["kafka_timestamp"])
    return models.traffic_forecast(spark, silver)


def page_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Ten pages for every human editor to work on next, learned from who changed which pages."""
    prepare(spark)
    return suggestions.page_suggestions(refine.silver_rows(tables.broker_records(spark, source), ["editor_name", *suggestions.PAGE]))
