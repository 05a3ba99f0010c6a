"""Admission of landed feed captures: extract SSE payloads, skip heartbeats, reject
what is not a JSON object with a usable title, stamp ingestion time and key by title.

The producer's per-event loop becomes column expressions over whole captures: every
frame is decided independently, so admission runs in parallel over any number of
capture files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import clock, jsonvalue as J, text

SKIPPED, REJECTED, SENT = "skipped", "rejected", "sent"


def payloads(frames: DataFrame) -> DataFrame:
    """Frames with their ``payload`` (NULL without a data line) and ``heartbeat``."""
    out = frames.withColumn("payload", text.sse_payload(F.col("block")))
    return out.withColumn("heartbeat", text.is_heartbeat(F.col("payload")))


def decided(frames: DataFrame) -> DataFrame:
    """Every frame with ``outcome`` (skipped, rejected, sent), ``reason`` for rejects
    (invalid_json, not_object, bad_title), ``title`` and the parsed document."""
    base = payloads(frames).withColumn("_doc", J.wrapped_parse(F.col("payload")))
    valid = J.is_one_value(F.col("payload"), F.col("_doc"))
    is_object = F.col("payload").rlike(r"^[ \t\r\n]*\{")
    title_path = J.json_path("title")
    title_sub = F.try_variant_get(F.col("_doc"), title_path, "variant")
    title_type = J.variant_type(title_sub)
    bad_title = title_sub.isNotNull() & (title_type != "STRING")
    reason = (F.when(F.col("heartbeat"), F.lit(None))
              .when(~valid, F.lit("invalid_json"))
              .when(~is_object, F.lit("not_object"))
              .when(bad_title, F.lit("bad_title")))
    outcome = (F.when(F.col("heartbeat"), F.lit(SKIPPED))
               .when(reason.isNotNull(), F.lit(REJECTED))
               .otherwise(F.lit(SENT)))
    staged = base.select(*frames.columns, "payload", "heartbeat", "_doc",
                         F.inline(F.array(F.struct(reason.alias("reason"), outcome.alias("outcome"),
                                                   J.typed(F.col("_doc"), title_path, "string").alias("title")))))
    return staged


def _with_stamp(payload: Column, doc: Column, stamp: Column) -> Column:
    """An object's text with ``ingestion_timestamp`` set to ``stamp``.

    All other text stays as it came, so numbers of any size keep their value.  An earlier
    stamp is replaced where it stands if the text names it once, with a plain value; only
    objects that name it otherwise are written anew from their parsed fields."""
    field = F.concat(F.lit('"ingestion_timestamp":"'), stamp, F.lit('"'))
    start = F.regexp_replace(payload, r"[ \t\r\n]*\}[ \t\r\n]*$", "")
    appended = F.concat(start, F.when(start.rlike(r"^[ \t\r\n]*\{$"), F.lit("")).otherwise(F.lit(",")), field, F.lit("}"))
    plain = r'"ingestion_timestamp"[ \t\r\n]*:[ \t\r\n]*("(\\.|[^"\\])*"|[^"\[{,}\s]+)'
    named = F.regexp_count(payload, F.lit('"ingestion_timestamp"'))
    kept = F.map_filter(F.try_variant_get(doc, "$[0]", "map<string,variant>"), lambda k, v: k != F.lit("ingestion_timestamp"))
    anew = F.to_json(F.map_concat(kept, F.create_map(F.lit("ingestion_timestamp"), F.parse_json(F.concat(F.lit('"'), stamp, F.lit('"'))))))
    return (F.when(F.try_variant_get(doc, J.json_path("ingestion_timestamp"), "variant").isNull(), appended)
            .when((named == 1) & payload.rlike(plain), F.regexp_replace(payload, F.lit(plain), field)).otherwise(anew))


def stamped(decisions: DataFrame, now: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Sent frames as publishable records: ``frame_id``, ``record_key`` = UTF-8 title (empty
    bytes without one) and ``payload`` = the object with ``ingestion_timestamp`` set to
    ``now``, every other field kept.  ``keep`` names more columns to carry."""
    stamp = clock.iso_utc_text(now if now is not None else F.current_timestamp())
    sent = decisions.where(F.col("outcome") == SENT)
    return sent.select("frame_id", F.encode(F.coalesce(F.col("title"), F.lit("")), "UTF-8").alias("record_key"),
                       _with_stamp(F.col("payload"), F.col("_doc"), stamp).alias("payload"), *(keep or []))


def rejects(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome") == REJECTED).select(
        "frame_id", "capture_file", "payload", "reason")


def counts(decisions: DataFrame) -> DataFrame:
    """Per capture file: blocks, skipped heartbeats, rejected, sent and the title of
    the latest sent frame (by received_at, then frame_id)."""
    latest = F.struct(F.col("received_at"), F.col("frame_id"))
    is_sent = F.col("outcome") == SENT
    return decisions.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("outcome") == SKIPPED).alias("skipped"),
        F.count_if(F.col("outcome") == REJECTED).alias("errors"),
        F.count_if(is_sent).alias("sent"),
        F.max_by(F.struct(F.col("title")), F.when(is_sent, latest)).alias("_last"),
    ).select("capture_file", "blocks", "skipped", "errors", "sent",
             F.col("_last.title").alias("last_title"))


def running_counts(decisions: DataFrame) -> DataFrame:
    """Cumulative sent and error counts and the last sent title after every frame of
    a capture file, in arrival order."""
    order = Window.partitionBy("capture_file").orderBy("received_at", "frame_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = (F.col("outcome") == SENT).cast("long")
    err = (F.col("outcome") == REJECTED).cast("long")
    return decisions.select(
        "capture_file", "frame_id", "received_at",
        F.sum(sent).over(order).alias("sent"), F.sum(err).over(order).alias("errors"),
        F.last(F.when(F.col("outcome") == SENT, F.struct("title")), ignorenulls=True).over(order)
        .getField("title").alias("last_title"))
