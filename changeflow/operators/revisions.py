"""Revision histories: each page's newest revision, chains of parent and child revisions per
page, and breaks where a revision's parent is not the previous revision seen for its page."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import clock
from changeflow.operators import graph, ordered, refine


PAGE = ["server_name", "article_title"]
REVISION = ["revision", "text_size", "editor_name", "event_timestamp", "kafka_topic", "kafka_partition", "kafka_offset"]


def page_revisions(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Events that made a revision of a page, bots included: PAGE and REVISION columns.  Copies
    of a record stay, as nothing here counts them."""
    fields = [*PAGE, "revision_after", "text_size_after", "editor_name", "event_timestamp"]
    events = refine.parsed_events(records, fields)
    made = events.where(F.col("server_name").isNotNull() & F.col("article_title").isNotNull() & F.col("revision_after").isNotNull())
    return made.withColumnsRenamed({"revision_after": "revision", "text_size_after": "text_size"}).select(*PAGE, *REVISION, *(extra or []))


def _newest_first(*fields: str):
    """A struct that is smallest for the greatest revision, and for the first record of it."""
    return F.struct(F.bitwise_not("revision").alias("age"), "kafka_topic", "kafka_partition", "kafka_offset", *fields)


def newest(rows: DataFrame) -> DataFrame:
    """The greatest revision of each page; of records that carry it, the first by coordinates."""
    found = rows.groupBy(*PAGE).agg(F.min(_newest_first("revision", "text_size", "editor_name", "event_timestamp")).alias("r"))
    return found.select(*PAGE, *(F.col(f"r.{c}").alias(c) for c in REVISION))


#: Two hashes that stand for a page, so that its names do not travel with every revision.
PAGE_KEY = ["page", "page2"]


def _node(rev: str):
    return F.struct(*PAGE_KEY, F.col(rev).alias("rev"))


def _shortened(links: DataFrame, held: int = 1_000_000) -> DataFrame:
    """Links (PAGE_KEY, old, new) with the same chains, most of them as stars: among every ``held``
    links that lie together, each revision is linked with the smallest one that it reaches."""
    names = [*PAGE_KEY, "old", "new"]

    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        page, page2, old, new = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in names)
        nodes = np.tile(page, 2), np.tile(page2, 2), np.concatenate([old, new])
        order = np.lexsort(nodes[::-1])
        page, page2, revision = (x[order] for x in nodes)
        first = np.append(True, (page[1:] != page[:-1]) | (page2[1:] != page2[:-1]) | (revision[1:] != revision[:-1]))
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(first) - 1
        a, b = place[:len(old)], place[len(old):]
        least = np.arange(first.sum())
        while (least[a] != least[b]).any():
            np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
            while (least != least[least]).any():
                least = least[least]
        page, page2, revision = (x[first] for x in (page, page2, revision))
        moved = least != np.arange(len(least))
        return pa.RecordBatch.from_arrays([pa.array(x[moved]) for x in (page, page2, revision, revision[least])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append(batch)
            count += batch.num_rows
            if count >= held:
                yield stars(waiting)
                waiting, count = [], 0
        if count:
            yield stars(waiting)

    return links.select(*names).mapInArrow(run, ", ".join(f"{c} bigint" for c in names))


def chains(events: DataFrame, block_width: int = 1 << 20) -> DataFrame:
    """One row per chain (connected component of revision ids linked by events) of
    each (server_name, title) page: its smallest and greatest id and its size.

    Revisions of a page come to one task in blocks of successive ids, where most chains are
    followed to their ends; the rounds over all tasks then have little left to link."""
    rows = events.where(F.col("server_name").isNotNull() & F.col("article_title").isNotNull()).select(
        *PAGE, F.xxhash64(*PAGE).alias("page"), F.xxhash64(F.lit(1), *reversed(PAGE)).alias("page2"), "revision_before", "revision_after",
        F.floor(F.coalesce("revision_after", "revision_before") / block_width).alias("block")).repartition(*PAGE_KEY, "block").distinct().checkpoint()
    linked = rows.where(F.col("revision_before").isNotNull() & F.col("revision_after").isNotNull())
    edges = _shortened(linked.withColumnsRenamed({"revision_before": "old", "revision_after": "new"})).select(
        _node("old").alias("u"), _node("new").alias("v"))
    nodes = (rows.where(F.col("revision_before").isNotNull()).select(_node("revision_before").alias("node"))
             .unionByName(rows.where(F.col("revision_after").isNotNull())
                          .select(_node("revision_after").alias("node"))))
    labelled = graph.connected_components(edges, nodes)
    out = labelled.groupBy("component").agg(F.max("node.rev").alias("last_revision"),
                                             F.count(F.lit(1)).alias("revisions"))
    return out.select("component.*", "last_revision", "revisions").join(rows.select(*PAGE, *PAGE_KEY).distinct(), PAGE_KEY).select(
        *PAGE, F.col("rev").alias("first_revision"), "last_revision", "revisions")


def chain_breaks(events: DataFrame, block_width: int = 4096) -> DataFrame:
    """Per page in ascending revision_after order, rows whose non-NULL revision_before
    differs from the previous row's revision_after."""
    rows = (events.where(F.col("server_name").isNotNull() & F.col("article_title").isNotNull()
                         & F.col("revision_after").isNotNull())
            .select("server_name", "article_title", "revision_before", "revision_after").distinct()
            .checkpoint())
    rows = rows.withColumn("_order", F.struct("revision_after", "revision_before"))
    with_prev = ordered.previous_value(
        rows, ["server_name", "article_title"], "_order",
        F.floor(F.col("revision_after") / block_width), "revision_after", "previous_after")
    breaks = with_prev.where(F.col("previous_after").isNotNull()
                             & F.col("revision_before").isNotNull()
                             & (F.col("revision_before") != F.col("previous_after")))
    return breaks.select("server_name", "article_title", "revision_before", "revision_after",
                         "previous_after")


def text_by_host_hour(rows: DataFrame) -> DataFrame:
    """Per host and hour with events: how many pages it had by then and how much text they held.

    ``rows`` are page revisions with ``kafka_timestamp``.  Each page adds the change of its
    text in the hours in which it changed, and a host's state is the running sum."""
    state = _newest_first("text_size")
    hourly = rows.groupBy(*PAGE, clock.hour_of(F.col("kafka_timestamp")).alias("hour")).agg(F.min(state).alias("best"))
    # A page has one row per hour, however often it was changed.
    pages = Window.partitionBy(*PAGE).orderBy("hour")
    known = hourly.withColumn("state", F.min("best").over(pages.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = F.lag("state").over(pages)
    size = lambda s: F.coalesce(s["text_size"], F.lit(0))
    moves = known.select("server_name", "hour", before.isNull().cast("long").alias("pages"),
                         (size(F.col("state")) - size(before)).alias("text_size"))
    per_hour = moves.groupBy("server_name", "hour").agg(F.sum("pages").alias("pages"), F.sum("text_size").alias("text_size"))
    so_far = Window.partitionBy("server_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select("server_name", "hour", *(F.sum(c).over(so_far).alias(c) for c in ("pages", "text_size")))


def changes_since(rows: DataFrame, block_width: int = 4096) -> DataFrame:
    """Per page and human editor of it, what others changed after the editor's last revision.

    ``rows`` are page revisions with ``bot``.  Events of the same revision count as one, the
    first by coordinates.  Revisions are counted in blocks of successive ids, so that a page
    with very many of them is not sorted by one task."""
    first = F.min(F.struct("kafka_topic", "kafka_partition", "kafka_offset", "text_size", "editor_name", "bot")).alias("r")
    made = rows.groupBy(*PAGE, "revision").agg(first).select(
        *PAGE, "revision", F.floor(F.col("revision") / block_width).alias("block"), "r.text_size", "r.editor_name", "r.bot").checkpoint()

    human = F.max((~F.coalesce("bot", F.lit(False))).cast("int"))
    editors = (made.where(F.col("editor_name").isNotNull()).groupBy(*PAGE, "editor_name")
               .agg(F.max("revision").alias("last_own_revision"), F.max_by(F.struct("text_size"), "revision").alias("own"), human.alias("human")))
    # Editors whose last revision is newer are those who changed the page since.
    newer_editors = _after(editors.withColumn("block", F.floor(F.col("last_own_revision") / block_width)), "last_own_revision", "new_editors")
    newest = made.groupBy(*PAGE).agg(F.max("revision").alias("newest_revision"), F.max_by(F.struct("text_size"), "revision").alias("top"))
    places = _after(made, "revision", "new_revisions").select(*PAGE, F.col("revision").alias("last_own_revision"), "new_revisions")
    found = newer_editors.where("human = 1").join(newest, PAGE).where("newest_revision > last_own_revision").join(places, [*PAGE, "last_own_revision"])
    return found.select(*PAGE, "editor_name", "last_own_revision", "newest_revision", "new_revisions", "new_editors",
                        F.try_subtract(F.col("top.text_size"), F.col("own.text_size")).alias("size_change"))


def _after(rows: DataFrame, revision: str, name: str) -> DataFrame:
    """``name`` = rows of the same page with a greater ``revision``, counted block by block."""
    later = Window.partitionBy(*PAGE).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*PAGE, "block").agg(F.count(F.lit(1)).alias("_n")).select(*PAGE, "block", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"))
    within = Window.partitionBy(*PAGE, "block").orderBy(F.desc(revision))
    return (rows.withColumn("_place", F.row_number().over(within) - 1).join(blocks, [*PAGE, "block"])
            .withColumn(name, F.col("_place") + F.col("_later")).drop("_place", "_later", "block"))
