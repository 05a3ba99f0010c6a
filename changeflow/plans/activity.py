"""Jobs on who changes what: bots, editors, pages, revisions, latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import clock
from changeflow.operators import editors, graph, quantiles, refine, revisions, serving, sketches
from changeflow.session import prepare
from changeflow.sources import tables

LOG_FIELDS = {"log_type": ("log_type", "string"), "log_action": ("log_action", "string")}


def _records(spark: SparkSession, source: str) -> DataFrame:
    prepare(spark)
    return tables.broker_records(spark, source)


def _silver(spark: SparkSession, source: str, fields: list[str]) -> DataFrame:
    return refine.silver_rows(_records(spark, source), fields)


def bot_share_by_host(spark: SparkSession, source: str) -> DataFrame:
    """Per host (NULL a group), events and those flagged as bots, Silver's drops included."""
    events = refine.event_rows(_records(spark, source), ["server_name"])
    out = events.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("bot") == F.lit(True)).alias("bot_events"))
    return out.withColumn("bot_share", (F.col("bot_events") / F.col("events")).cast("double"))


def log_actions(spark: SparkSession, source: str) -> DataFrame:
    """Log events by log type and action, fields only the raw JSON keeps."""
    events = refine.event_rows(_records(spark, source), ["change_type", "log_type", "log_action"],
                               extra=LOG_FIELDS)
    logs = events.where(F.col("change_type") == "log")
    return logs.groupBy("log_type", "log_action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("bot") == F.lit(True)).alias("bot_events"))


def revert_rate_by_host(spark: SparkSession, source: str) -> DataFrame:
    """Per host, non-bot edits and those that revert: by their comment, or by undoing exactly
    the size change of the revision before them."""
    events = refine.event_rows(_records(spark, source), [
        "server_name", "change_type", "edit_summary", "size_change", "revision_before", "revision_after"])
    edit = refine.is_human(F.col("bot")) & F.coalesce(F.col("change_type") == "edit", F.lit(False))
    said = edit & F.coalesce(F.lower("edit_summary").contains("revert"), F.lit(False))
    # An edit and the revision that it would undo meet in one group, without a join.
    undoes = F.struct(F.col("revision_before").alias("revision"), F.col("size_change").alias("change"),
                      edit.cast("long").alias("edits"), said.cast("long").alias("said"), F.lit(False).alias("undone"))
    undone = F.struct(F.col("revision_after").alias("revision"), F.try_subtract(F.lit(0).cast("long"), "size_change").alias("change"),
                      F.lit(0).cast("long").alias("edits"), F.lit(0).cast("long").alias("said"), F.lit(True).alias("undone"))
    meetings = (events.select("server_name", F.inline(F.array(undoes, undone))).groupBy("server_name", "revision", "change")
                .agg(F.sum("edits").alias("edits"), F.sum("said").alias("said"), F.bool_or("undone").alias("undone")))
    exact = F.col("undone") & F.col("server_name").isNotNull() & F.col("revision").isNotNull() & (F.col("change") != 0)
    out = meetings.groupBy("server_name").agg(
        F.sum("edits").alias("edits"), F.sum(F.when(exact, F.col("edits")).otherwise(F.col("said"))).alias("reverts"))
    return out.where("edits > 0").withColumn("revert_rate", (F.col("reverts") / F.col("edits")).cast("double"))


def edit_wars(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of editors who revert each other on a page, for moderators to step in.

    A revert, as ``revert_rate_by_host`` counts them, hits the editor whose revision it
    follows.  Each side's reverts count once per revision."""
    page = ["server_name", "article_title"]
    events = refine.event_rows(_records(spark, source), [
        *page, "change_type", "edit_summary", "size_change", "editor_name", "revision_before", "revision_after"])
    events = events.where("server_name IS NOT NULL").checkpoint()
    edits = events.where(refine.is_human(F.col("bot")) & (F.col("change_type") == "edit")).dropna(
        subset=[*page, "editor_name", "revision_before", "revision_after"])
    said = F.coalesce(F.lower("edit_summary").contains("revert"), F.lit(False))
    undo = F.try_subtract(F.lit(0).cast("long"), "size_change")
    sizes = events.select("server_name", F.col("revision_after").alias("revision_before"), F.col("size_change").alias("_undone"))
    exact = edits.where(~said & (F.col("size_change") != 0)).withColumn("_undone", undo).join(
        sizes, ["server_name", "revision_before", "_undone"], "left_semi")
    columns = [*page, "editor_name", "revision_before", "revision_after"]
    reverts = edits.where(said).select(*columns).unionByName(exact.select(*columns))
    made = events.select(*page, F.col("revision_after").alias("revision_before"), F.col("editor_name").alias("_other"))
    hits = (reverts.join(made, [*page, "revision_before"]).where(F.col("editor_name") != F.col("_other"))
            .select(*page, "editor_name", "_other", "revision_after").distinct())
    first = F.col("editor_name") < F.col("_other")
    pairs = hits.groupBy(*page, F.least("editor_name", "_other").alias("editor_a"),
                         F.greatest("editor_name", "_other").alias("editor_b"))
    return (pairs.agg(F.count_if(first).alias("reverts_by_a"), F.count_if(~first).alias("reverts_by_b"))
            .where("reverts_by_a > 0 AND reverts_by_b > 0"))


def net_growth_by_article(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    silver = _silver(spark, source, ["server_name", "article_title", "size_change"])
    rows = silver.where(F.col("server_name").isNotNull() & F.col("article_title").isNotNull()
                        & F.col("size_change").isNotNull())
    pages = rows.groupBy("server_name", "article_title").agg(
        F.try_sum("size_change").cast("long").alias("net_size_change"), F.count(F.lit(1)).alias("edits"))
    order = [F.col("net_size_change").desc(), F.col("server_name").asc(), F.col("article_title").asc()]
    return serving.ranked(pages, order, k).select(
        "rank", "server_name", "article_title", "net_size_change", "edits")


def editor_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    return editors.leaderboard(_silver(spark, source, ["editor_name", "size_change", "server_name"]))


def anonymous_edit_share(spark: SparkSession, source: str) -> DataFrame:
    return editors.anonymous_share(_silver(spark, source, ["server_name", "editor_name"]))


def patrol_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Per host, flagged non-bot changes and those still unpatrolled."""
    silver = _silver(spark, source, ["server_name", "is_patrolled"])
    rows = silver.where(F.col("server_name").isNotNull() & F.col("is_patrolled").isNotNull())
    out = rows.groupBy("server_name").agg(F.count(F.lit(1)).alias("flagged"),
                                          F.count_if(~F.col("is_patrolled")).alias("unpatrolled"))
    return out.withColumn("unpatrolled_share", (F.col("unpatrolled") / F.col("flagged")).cast("double"))


def editor_sessions(spark: SparkSession, source: str) -> DataFrame:
    return editors.sessions(_silver(spark, source, ["editor_name", "event_timestamp", "server_name"]))


def co_edit_components(spark: SparkSession, source: str) -> DataFrame:
    """Editors linked through pages they both changed, as connected components.

    Each page links its editors to the page's smallest editor (a star), so a page
    with many editors adds one edge per editor, never one per pair."""
    silver = _silver(spark, source, ["server_name", "article_title", "editor_name"])
    edits = (silver.where(F.col("server_name").isNotNull() & F.col("article_title").isNotNull()
                          & F.col("editor_name").isNotNull())
             .select("server_name", "article_title", "editor_name").distinct().checkpoint())
    hubs = edits.groupBy("server_name", "article_title").agg(F.min("editor_name").alias("_hub"))
    edges = (edits.join(hubs, ["server_name", "article_title"])
             .select(F.col("editor_name").alias("u"), F.col("_hub").alias("v")))
    labelled = graph.connected_components(edges, edits.select(F.col("editor_name").alias("node")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labelled.join(sizes, "component")
            .select(F.col("node").alias("editor_name"), "component", "component_size"))


def text_size_by_host_hour(spark: SparkSession, source: str) -> DataFrame:
    """How much text the known pages of a host hold at the end of each hour."""
    return revisions.text_by_host_hour(revisions.page_revisions(_records(spark, source), ["kafka_timestamp"]))


def watchlist_digest(spark: SparkSession, source: str) -> DataFrame:
    """What happened to the pages an editor changed since the editor's last change."""
    return revisions.changes_since(revisions.page_revisions(_records(spark, source), ["bot"]))


def revision_chains(spark: SparkSession, source: str) -> DataFrame:
    events = refine.event_rows(_records(spark, source),
                               ["server_name", "article_title", "revision_before", "revision_after"])
    return revisions.chains(events)


def revision_chain_breaks(spark: SparkSession, source: str) -> DataFrame:
    events = refine.event_rows(_records(spark, source),
                               ["server_name", "article_title", "revision_before", "revision_after"])
    return revisions.chain_breaks(events)


def _latencies(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["server_name", "ingestion_timestamp", "event_timestamp"])
    rows = silver.where(F.col("server_name").isNotNull()).select(
        "server_name", clock.latency_micros(F.col("ingestion_timestamp"),
                                            F.col("event_timestamp")).alias("latency_us"))
    return rows.where(F.col("latency_us").isNotNull())


def latency_by_host(spark: SparkSession, source: str) -> DataFrame:
    """Exact nearest-rank median and 95th percentile, and the maximum, per host."""
    rows = _latencies(spark, source)
    ranks = quantiles.nearest_rank(rows, ["server_name"], "latency_us", {"p50_us": 0.5, "p95_us": 0.95},
                                   maximum="max_us")
    return ranks.select("server_name", "events", "p50_us", "p95_us", "max_us")


def approx_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    summary = sketches.quantile_summary(_latencies(spark, source), ["server_name"], "latency_us", [0.5, 0.95])
    return summary.select("server_name", F.col("rows").alias("events"),
                          F.col("q0").alias("p50_us"), F.col("q1").alias("p95_us"))


def approx_size_change_quantiles(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["namespace_id", "size_change"])
    summary = sketches.quantile_summary(silver, ["namespace_id"], "size_change", [0.5, 0.9, 0.99])
    return summary.select("namespace_id", "rows", F.col("q0").alias("p50"),
                          F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def approx_distinct_editors(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver(spark, source, ["server_name", "editor_name"]).where(F.col("server_name").isNotNull())
    return sketches.distinct_estimate(silver, ["server_name"], "editor_name").withColumnRenamed(
        "estimate", "editors_estimate")


def approx_unique_articles(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct titles, NULL counted as one value (it is hashed as a struct)."""
    silver = _silver(spark, source, ["article_title"])
    return silver.agg(F.approx_count_distinct(F.struct("article_title"), 0.01)
                      .cast("double").alias("articles_estimate"))


def approx_top_articles(spark: SparkSession, source: str) -> DataFrame:
    top = sketches.heavy_hitters(_silver(spark, source, ["article_title"]), "article_title")
    return top.withColumnRenamed("estimate", "estimated_edits").select(
        F.col("rank").cast("int"), "article_title", "estimated_edits")
