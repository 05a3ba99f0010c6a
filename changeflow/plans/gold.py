"""Jobs over Silver and the Gold layer: per-batch partials, merged totals, rankings,
KPIs, previews, compaction and backfill."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions import clock, text
from changeflow.operators import batches, ordered, refine, rollups, serving
from changeflow.session import dataset_root, prepare
from changeflow.sources import lake, merged, tables

GOLD_SCHEMAS = {
    "top_articles": schemas.GOLD_ARTICLES,
    "metrics_by_wiki": schemas.GOLD_NAMESPACES,
    "edits_by_language": schemas.GOLD_HOSTS,
    "edits_timeseries": schemas.GOLD_MINUTES,
}


def gold_path(spark: SparkSession, source: str, name: str) -> str:
    """Where all jobs keep one Gold table of an input folder."""
    return f"{dataset_root(spark, source)}/gold/{name}"


def _silver(spark: SparkSession, source: str, fields: list[str]) -> DataFrame:
    prepare(spark)
    return refine.silver_rows(tables.broker_records(spark, source), fields)


def _silver_batched(spark: SparkSession, source: str, fields: list[str]) -> DataFrame:
    silver = _silver(spark, source, fields)
    return batches.assign_batches(silver, tables.batch_offsets(spark, source))


def _title_order(count: str):
    return [F.col(count).desc(), F.col("article_title").asc_nulls_last()]


# Per-batch Gold partials ------------------------------------------------------------

def build_partials(spark: SparkSession, source: str, names: list[str]) -> dict[str, DataFrame]:
    """Rebuild Gold partial tables from the whole topic, all from one parse: written
    partitioned by batch (a full rewrite, so a rerun writes no row twice) and returned from
    the persisted result instead of listing every batch partition again."""
    fields = list(dict.fromkeys(f for name in names for f in rollups.GOLD_INPUTS[name]))
    silver = _silver_batched(spark, source, fields)
    if len(names) > 1:
        silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
    built = {}
    for name in names:
        cols = [f.name for f in GOLD_SCHEMAS[name]]
        built[name] = rollups.GOLD_TABLES[name].partial(silver, by=["batch_id"]).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
        path = gold_path(spark, source, name)
        lake.write_batches(built[name], path)
        restore_batches(spark, path)
    if len(names) > 1:
        silver.unpersist()
    return built


def _gold_partials(spark: SparkSession, source: str, name: str) -> DataFrame:
    return build_partials(spark, source, [name])[name]


def gold_article_partials(spark: SparkSession, source: str) -> DataFrame:
    """Per micro-batch, Silver rows per title; written partitioned by batch."""
    return _gold_partials(spark, source, "top_articles")


def gold_namespace_partials(spark: SparkSession, source: str) -> DataFrame:
    """Per micro-batch, seven change measures per namespace and change type."""
    return _gold_partials(spark, source, "metrics_by_wiki")


def gold_host_partials(spark: SparkSession, source: str) -> DataFrame:
    """Per micro-batch, Silver rows per whole host name."""
    return _gold_partials(spark, source, "edits_by_language")


def gold_minute_partials(spark: SparkSession, source: str) -> DataFrame:
    """Per micro-batch, Silver rows per minute of record time."""
    return _gold_partials(spark, source, "edits_timeseries")


# Merged totals ----------------------------------------------------------------------

def article_totals(spark: SparkSession, source: str) -> DataFrame:
    return rollups.ARTICLES.partial(_silver(spark, source, ["article_title"]))


def host_totals(spark: SparkSession, source: str) -> DataFrame:
    partial = rollups.HOSTS.partial(_silver(spark, source, ["server_name"]))
    return partial.select("wiki_language", F.col("edit_count").alias("total_edits"))


def namespace_metrics(spark: SparkSession, source: str) -> DataFrame:
    return rollups.NAMESPACES.partial(
        _silver(spark, source, rollups.GOLD_INPUTS["metrics_by_wiki"]))


def article_edits_only(spark: SparkSession, source: str) -> DataFrame:
    """Titles counted over genuine article edits only: type edit in namespace 0."""
    silver = _silver(spark, source, ["change_type", "namespace_id", "article_title"])
    edits = silver.where((F.col("change_type") == "edit") & (F.col("namespace_id") == 0))
    return rollups.ARTICLES.partial(edits)


def language_code_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per host prefix (text before the first dot)."""
    silver = _silver(spark, source, ["server_name"]).where(F.col("server_name").isNotNull())
    return (silver.groupBy(text.host_prefix(F.col("server_name")).alias("language_code"))
            .agg(F.count(F.lit(1)).alias("edit_count")))


def article_counts_by_editor(silver: DataFrame, known_bots: DataFrame) -> DataFrame:
    """Per title: Silver rows, and how many of them known bots (``editor_name``) made."""
    bots = known_bots.select("editor_name", F.lit(1).alias("is_bot"))
    # Few rows per title and editor remain to be joined, whatever either of them holds.
    counts = silver.groupBy("article_title", "editor_name").agg(F.count(F.lit(1)).alias("edits"))
    return (counts.join(bots, "editor_name", "left").groupBy("article_title")
            .agg(F.sum("edits").alias("counted_edits"), F.coalesce(F.sum(F.col("edits") * F.col("is_bot")), F.lit(0)).alias("retracted_edits")))


def correct_totals(table: merged.MergedTable, wanted: DataFrame) -> DataFrame:
    """Bring stored article totals to ``wanted`` by adding the differences, so that a repeated
    correction adds nothing.  Returns the corrected table."""
    keys, sums = ["article_title"], ["counted_edits", "retracted_edits"]
    stored = table.rows().select(*keys, *(-F.col(c) for c in sums))
    changes = merged_counts(wanted.select(*keys, *sums).unionAll(stored)).where("counted_edits != 0 OR retracted_edits != 0").checkpoint()
    if not changes.isEmpty():
        table.add(changes, 1 + (table.last("corrections") or 0), "corrections")
    return table.rows()


def merged_counts(rows: DataFrame) -> DataFrame:
    sums = ["counted_edits", "retracted_edits"]
    return rows.groupBy("article_title").agg(*(F.sum(c).cast("long").alias(c) for c in sums))


def retract_unflagged_bots(spark: SparkSession, source: str) -> DataFrame:
    """Take changes of known bots whose bot flag was missing out of the stored article totals.

    A known bot is an editor with at least one change flagged as a bot's and none flagged as
    a human's.  The stored table keeps what was counted and what was taken back."""
    prepare(spark)
    events = refine.event_rows(tables.broker_records(spark, source), ["article_title", "editor_name"]).persist(StorageLevel.MEMORY_AND_DISK)
    bots = (events.where(F.col("editor_name").isNotNull() & F.col("bot").isNotNull()).groupBy("editor_name")
            .agg(F.min("bot").alias("only_bot")).where("only_bot"))
    table = merged.MergedTable(spark, f"{dataset_root(spark, source)}/gold/article_totals",
                               "article_title string, counted_edits bigint, retracted_edits bigint", merged_counts)
    stored = correct_totals(table, article_counts_by_editor(events.where(refine.is_human(F.col("bot"))), bots))
    events.unpersist()
    return stored.select("article_title", "counted_edits", "retracted_edits", (F.col("counted_edits") - F.col("retracted_edits")).alias("total_edits"))


# Rankings ---------------------------------------------------------------------------

def top_articles(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    totals = article_totals(spark, source)
    return serving.ranked(totals, _title_order("total_edits"), k).select(
        "rank", "article_title", "total_edits")


def top_languages(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    totals = host_totals(spark, source)
    order = [F.col("total_edits").desc(), F.col("wiki_language").asc()]
    return serving.ranked(totals, order, k).select("rank", "wiki_language", "total_edits")


def language_share(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Each of the k busiest hosts' percentage of the k's combined changes."""
    top = top_languages(spark, source, k)
    return serving.share_of_total(top, "total_edits", "share").select(
        "rank", "wiki_language", "total_edits", "share")


def top_articles_by_host(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    silver = _silver(spark, source, ["server_name", "article_title"])
    counts = (silver.where(F.col("server_name").isNotNull())
              .groupBy("server_name", "article_title").agg(F.count(F.lit(1)).alias("edits")))
    top = serving.ranked_within(counts, ["server_name"], _title_order("edits"), k,
                                salt=16, salt_cols=["article_title"])
    return top.select("server_name", "rank", "article_title", "edits")


def batch_article_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Titles ranked within each micro-batch, every title of the batch kept."""
    partials = rollups.ARTICLES.partial(
        _silver_batched(spark, source, ["article_title"]), by=["batch_id"])
    ranked = ordered.positions(partials.withColumnRenamed("total_edits", "edits"), _title_order("edits"), "rank", ["batch_id"])
    return ranked.select("batch_id", F.col("rank").cast("int"), "article_title", "edits")


# KPIs, gate and previews ------------------------------------------------------------

def dashboard_kpis(spark: SparkSession, source: str) -> DataFrame:
    silver = _silver_batched(spark, source, ["article_title", "server_name", "kafka_timestamp"])
    return serving.dashboard_kpis(silver)


def has_data(spark: SparkSession, source: str) -> DataFrame:
    """Whether the Gold layer would hold anything to show: at least one Silver row."""
    return serving.has_rows([_silver(spark, source, ["article_title"])])


def has_gold_data(spark: SparkSession, gold_root: str) -> DataFrame:
    """The dashboard gate over stored Gold tables; missing tables count as empty."""
    scans = [lake.scan(spark, f"{gold_root}/{name}", schema)
             for name, schema in GOLD_SCHEMAS.items()]
    return serving.has_rows(scans)


def article_preview(spark: SparkSession, source: str, n: int = 30) -> DataFrame:
    partials = rollups.ARTICLES.partial(
        _silver_batched(spark, source, ["article_title"]), by=["batch_id"])
    order = [F.col("batch_id").asc(), F.col("total_edits").desc(),
             F.col("article_title").asc_nulls_last()]
    return serving.ranked(partials, order, n, "position").select(
        "position", "batch_id", "article_title", "total_edits")


def metrics_preview(spark: SparkSession, source: str, n: int = 30) -> DataFrame:
    fields = ["namespace_id", "change_type", "size_change"]
    silver = _silver_batched(spark, source, fields)
    partials = silver.groupBy("batch_id", "namespace_id", "change_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("size_change").alias("total_size_delta"))
    order = [F.col("batch_id").asc_nulls_last(), F.col("namespace_id").asc_nulls_last(),
             F.col("change_type").asc_nulls_last()]
    return serving.ranked(partials, order, n, "position").select(
        "position", "batch_id", "namespace_id", "change_type", "event_count", "total_size_delta")


def host_preview(spark: SparkSession, source: str, n: int = 30) -> DataFrame:
    partials = rollups.HOSTS.partial(
        _silver_batched(spark, source, ["server_name"]), by=["batch_id"])
    order = [F.col("batch_id").asc(), F.col("edit_count").desc(), F.col("wiki_language").asc()]
    return serving.ranked(partials, order, n, "position").select(
        "position", "batch_id", "wiki_language", "edit_count")


def minute_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Per minute of record time, how many micro-batches added to it."""
    silver = _silver_batched(spark, source, ["kafka_timestamp"])
    rows = silver.withColumn("minute", clock.minute_of(F.col("kafka_timestamp")))
    per_batch = rows.groupBy("minute", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_batch.groupBy("minute").agg(
        F.count(F.lit(1)).alias("batches"), F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"), F.sum("_n").cast("long").alias("edits"))


def host_daily_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Stored host partials as daily totals, so that a chart over years reads one row per host
    and day.  Partials that a repeated batch appended again count once; a rerun replaces
    the days it covers."""
    prepare(spark)
    partials = tables.gold_host_history(spark, source).dropDuplicates(["batch_id", "wiki_language"])
    daily = (partials.groupBy("wiki_language", clock.utc_day(F.col("planned_at")).alias("day"))
             .agg(F.sum("edit_count").alias("total_edits"))).checkpoint()
    lake.write_partitions(daily, f"{dataset_root(spark, source)}/gold/hosts_by_day", ["day"])
    return daily


# Compaction and backfill ------------------------------------------------------------

COMPACTION_POINTER = ".compaction.json"
NOT_COMPACTED = {"cutoff": None}


def _compaction(spark: SparkSession, path: str) -> dict:
    pointer = lake.read_text_file(spark, f"{path}{COMPACTION_POINTER}")
    return json.loads(pointer) if pointer else NOT_COMPACTED


def restore_batches(spark: SparkSession, path: str) -> None:
    """Let readers see single batches again, after all that a compaction rolled up were rewritten."""
    if _compaction(spark, path)["cutoff"] is not None:
        lake.write_text_file(spark, f"{path}{COMPACTION_POINTER}", json.dumps(NOT_COMPACTED))


def read_article_partials(spark: SparkSession, path: str) -> DataFrame:
    """The article partial table as readers see it.  After a compaction the pointer
    file names the rolled-up partials of batches up to the cutoff; readers take these
    and only later batches from the live table, so they never see both forms."""
    schema = schemas.GOLD_ARTICLES
    cols = [f.name for f in schema]
    live, info = lake.scan(spark, path, schema), _compaction(spark, path)
    if info["cutoff"] is None:
        return live.select(*cols)
    compacted = lake.scan(spark, info["path"], schema).select(*cols)
    return compacted.unionByName(live.where(F.col("batch_id") > info["cutoff"]).select(*cols))


def compact_article_partials(spark: SparkSession, path: str, cutoff: int, free_space: bool = False) -> DataFrame:
    """Roll up partials of batches up to ``cutoff`` into one per title, switch readers to
    these with one pointer file and, with ``free_space``, remove the batches they replace.
    Only a run that wrote the table itself may ask for that.

    Rolled-up batches cannot be told apart again, so a lower cutoff than the last is
    refused; the same one changes nothing."""
    reached = _compaction(spark, path)["cutoff"]
    if reached is not None and cutoff < reached:
        raise ValueError(f"batches up to {reached} are already compacted; {cutoff} is lower")
    if cutoff == reached:
        return read_article_partials(spark, path)
    old = read_article_partials(spark, path).where(F.col("batch_id") <= cutoff)
    target = f"{path}_compacted/through={cutoff}"
    # All rows go to one folder from where they were summed, by as many tasks as that took.
    lake.write_table(rollups.ARTICLES.merge(old).select("article_title", "total_edits"), f"{target}/batch_id={cutoff}")
    lake.write_text_file(spark, f"{path}{COMPACTION_POINTER}", json.dumps({"cutoff": cutoff, "path": target}))
    if free_space:
        for folder in lake.batch_folders(spark, path, cutoff):
            lake.remove(spark, folder)
    return read_article_partials(spark, path)


def gold_compaction(spark: SparkSession, source: str, cutoff: int | None = None) -> DataFrame:
    """Article partials after rolling up every batch up to ``cutoff`` (default: the
    middle logged batch) into one partial per title."""
    prepare(spark)
    gold_article_partials(spark, source).unpersist()
    if cutoff is None:
        bounds = tables.batch_offsets(spark, source).agg(
            F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
        cutoff = int(((bounds["lo"] or 0) + (bounds["hi"] or 0)) // 2)
    path = gold_path(spark, source, "top_articles")
    return compact_article_partials(spark, path, cutoff, free_space=True).select(
        "batch_id", "article_title", "total_edits")


def gold_backfill(spark: SparkSession, source: str, from_batch: int | None = None,
                  to_batch: int | None = None) -> DataFrame:
    """Rebuild Silver and the four Gold partial tables of batches ``from_batch`` to
    ``to_batch`` from the stored records, replacing only those batches' partitions.
    Defaults: the middle third of the logged batches.

    Article partials that a compaction rolled up together with a rebuilt batch cannot be
    corrected one by one, so those batches' article partials are rebuilt as well."""
    prepare(spark)
    offsets = tables.batch_offsets(spark, source)
    lo, hi = (int(x or 0) for x in offsets.agg(F.min("batch_id"), F.max("batch_id")).first())
    if from_batch is None or to_batch is None:
        from_batch, to_batch = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    if from_batch > to_batch:
        raise ValueError("from_batch must not exceed to_batch")
    path = gold_path(spark, source, "top_articles")
    cutoff = _compaction(spark, path)["cutoff"]
    rolled_up = cutoff is not None and from_batch <= cutoff
    first, last = (min(lo, from_batch), max(to_batch, cutoff)) if rolled_up else (from_batch, to_batch)

    logged = offsets.where(F.col("batch_id").between(first, last))
    records = _records_of(tables.broker_records(spark, source), logged)
    wide = (batches.assign_batches(refine.silver_rows(records), logged)
            .select(*refine.SILVER_ORDER, "batch_id").persist(StorageLevel.MEMORY_AND_DISK))
    asked = wide.where(F.col("batch_id").between(from_batch, to_batch))
    lake.replace_batches(asked, f"{dataset_root(spark, source)}/silver", from_batch, to_batch)
    for name, table in rollups.GOLD_TABLES.items():
        rows, ends = (wide, (first, last)) if name == "top_articles" else (asked, (from_batch, to_batch))
        lake.replace_batches(table.partial(rows, by=["batch_id"]), gold_path(spark, source, name), *ends)
    if rolled_up:
        restore_batches(spark, path)
    wide.unpersist()
    return lake.scan(spark, path, schemas.GOLD_ARTICLES).where(F.col("batch_id").between(from_batch, to_batch)).select(
        "batch_id", "article_title", "total_edits")


def _records_of(records: DataFrame, logged: DataFrame) -> DataFrame:
    """The records in the span of offsets that the logged batches cover; the span prunes the scan."""
    keep = F.lit(False)
    for s in (logged.groupBy("topic", "kafka_partition")
              .agg(F.min("start_offset").alias("lo"), F.max("end_offset").alias("hi")).collect()):
        keep = keep | ((F.col("topic") == s["topic"]) & (F.col("partition") == s["kafka_partition"])
                       & (F.col("offset") >= s["lo"]) & (F.col("offset") < s["hi"]))
    return records.where(keep)
