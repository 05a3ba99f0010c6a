"""Decode topic records, parse change events once, and build Bronze and Silver rows.

Every reader of the topic sees one row per record: rows equal in (topic, partition,
offset) are copies of one record and count once, while a republished copy at another
offset is a record of its own.  Values are parsed once per row, below a generator, so
that filters on parsed fields cannot be pushed back into a second parse; de-duplication
runs after the parse and filter, so the shuffle carries only the fields a query uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions import jsonvalue as J
from changeflow.session import PARSE_TASKS_CONF

COORDINATES = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]

# Silver column -> (event field path, JSON type); size_change is derived.
EVENT_FIELDS: dict[str, tuple[str, str]] = {
    "event_id": ("id", "scalar"),
    "change_type": ("type", "string"),
    "namespace_id": ("namespace", "bigint"),
    "article_title": ("title", "string"),
    "edit_summary": ("comment", "string"),
    "event_timestamp": ("timestamp", "bigint"),
    "editor_name": ("user", "string"),
    "is_minor_edit": ("minor", "boolean"),
    "is_patrolled": ("patrolled", "boolean"),
    "text_size_before": ("length.old", "bigint"),
    "text_size_after": ("length.new", "bigint"),
    "revision_before": ("revision.old", "bigint"),
    "revision_after": ("revision.new", "bigint"),
    "ingestion_timestamp": ("ingestion_timestamp", "string"),
    "server_name": ("server_name", "string"),
    "bot": ("bot", "boolean"),
}

SILVER_ORDER = [
    "event_id", "change_type", "namespace_id", "article_title", "edit_summary",
    "event_timestamp", "editor_name", "is_minor_edit", "is_patrolled", "text_size_before",
    "text_size_after", "size_change", "revision_before", "revision_after",
    "ingestion_timestamp", "server_name", "kafka_topic", "kafka_partition", "kafka_offset",
    "kafka_timestamp",
]


def _path(field: str) -> str:
    parts = field.split(".")
    return J.json_path(parts[0]) + "".join(f"['{p}']" for p in parts[1:])


def size_change(after: Column, before: Column) -> Column:
    """New length minus old length; NULL when either is missing."""
    return F.try_subtract(after, before)


def decoded(records: DataFrame) -> DataFrame:
    """Broker records with key and value read as text and Bronze column names."""
    return records.select(
        J.utf8_text(F.col("key")).alias("kafka_key"),
        J.utf8_text(F.col("value")).alias("raw_json"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def bronze_events(records: DataFrame) -> DataFrame:
    """Bronze: one row per record, unparsed and unfiltered."""
    return decoded(records).distinct()


def parsed_events(records: DataFrame, fields: list[str] | None = None,
                  extra: dict[str, tuple[str, str]] | None = None,
                  keep: list[str] | None = None, well_typed: bool = False) -> DataFrame:
    """One row per input row with the record coordinates, ``value_kind`` (empty,
    malformed, null, object, not_object) and the requested event fields.

    Fields absent from the object or of another JSON type are NULL; values that are
    not objects give NULL fields.  ``fields`` are Silver column names (``size_change``
    included), ``extra`` maps more names to (field path, JSON type) and ``keep`` names
    decoded columns to carry (kafka_key, raw_json)."""
    wanted = list(dict.fromkeys(fields if fields is not None else SILVER_ORDER))
    specs = dict(EVENT_FIELDS)
    specs.update(extra or {})
    keep = keep or []
    rows = spread(records, ["topic", "partition", "offset"])
    base = decoded(rows).select(*COORDINATES, *keep, "raw_json",
                                J.wrapped_parse(F.col("raw_json")).alias("_doc"))
    classified = base.select(*COORDINATES, *keep, "_doc",
                             J.json_kind(F.col("raw_json"), F.col("_doc")).alias("_kind"))
    is_object = F.col("_kind") == J.OBJECT
    needed = set(wanted) | {"bot"}
    if "size_change" in wanted:
        needed |= {"text_size_after", "text_size_before"}
    names = sorted(n for n in needed if n != "size_change" and n not in COORDINATES)
    values = [F.when(is_object, J.typed(F.col("_doc"), _path(specs[n][0]), specs[n][1])).alias(n) for n in names]
    if well_typed:
        bad = F.lit(False)
        for name, jtype in schemas.DECLARED_FIELDS:
            bad = bad | J.field_mistyped(F.col("_doc"), name, jtype)
        values.append((~bad).alias("_well_typed"))
        names = names + ["_well_typed"]
    staged = classified.select(*COORDINATES, *keep, "_kind", *values)
    # The generator is a barrier: filters on parsed fields stay above it instead of
    # being pushed down into a second evaluation of the parse.
    row = [F.col("_kind").alias("value_kind")] + [F.col(n) for n in names]
    out = staged.select(*COORDINATES, *keep, F.inline(F.array(F.struct(*row))))
    if "size_change" in wanted:
        out = out.withColumn("size_change", size_change(F.col("text_size_after"),
                                                          F.col("text_size_before")))
    return out


def spread(records: DataFrame, keys: list[str]) -> DataFrame:
    """Spread records over as many parsing tasks as the session asks for, if it does.

    A landed file can hold a single row group, which one task would parse alone.  The
    rows are hash-partitioned on ``keys`` (the record coordinates, so later
    de-duplication finds them already clustered)."""
    tasks = records.sparkSession.conf.get(PARSE_TASKS_CONF, None)
    return records if records.isStreaming or not tasks else records.repartition(int(tasks), *keys)


def is_event(kind: Column) -> Column:
    """A value that is not NULL, empty, blank or JSON null."""
    return ~kind.isin(J.EMPTY, J.NULL_VALUE)


def is_human(bot: Column) -> Column:
    """Not flagged as a bot: a missing or mistyped flag counts as human."""
    return ~F.coalesce(bot, F.lit(False))


def event_rows(records: DataFrame, fields: list[str], extra=None, keep=None) -> DataFrame:
    """Distinct change events, bots included, with the requested fields."""
    cols = list(dict.fromkeys(fields + ["bot"]))
    events = parsed_events(records, cols, extra, keep)
    chosen = [*COORDINATES, *(keep or []), *cols]
    return events.filter(is_event(F.col("value_kind"))).select(*chosen).distinct()


def silver_rows(records: DataFrame, fields: list[str] | None = None, extra=None,
                drop_corrupt: bool = False) -> DataFrame:
    """Distinct non-bot change events with the requested Silver columns (and the
    record coordinates)."""
    return silver_copies(records, fields, extra, drop_corrupt).distinct()


def silver_copies(records: DataFrame, fields: list[str] | None = None, extra=None,
                  drop_corrupt: bool = False) -> DataFrame:
    """Silver rows before copies of a record are removed, for readers that do so themselves.

    By default malformed and non-object values stay as all-NULL rows and mistyped
    fields are NULL, as the consumer has always counted them.  ``drop_corrupt`` keeps
    only values that are well-typed change-event objects."""
    cols = list(dict.fromkeys(fields if fields is not None else SILVER_ORDER))
    events = parsed_events(records, cols, extra, well_typed=drop_corrupt)
    keep = (is_event(F.col("value_kind")) & is_human(F.col("bot")))
    if drop_corrupt:
        keep = keep & (F.col("value_kind") == J.OBJECT) & F.col("_well_typed")
    chosen = list(dict.fromkeys([*COORDINATES, *cols]))
    return events.filter(keep).select(*chosen)


def silver_events(records: DataFrame) -> DataFrame:
    """Silver: the twenty flattened columns of every non-bot change event."""
    return silver_rows(records).select(*SILVER_ORDER)
