"""Checks of a landed topic: corrupt values, re-deliveries, hot keys, partition sizes,
undeclared fields and title spellings."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changeflow import schemas
from changeflow.functions import jsonvalue as J
from changeflow.operators import refine


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a row count once."""
    return records.distinct()


def corrupt_records(records: DataFrame) -> DataFrame:
    """Records whose value is not a well-typed change event, with the first reason
    that applies: empty, malformed, not_object (JSON null included) or mistyped."""
    base = refine.decoded(records).select(
        *refine.COORDINATES[:3], "raw_json", J.wrapped_parse(F.col("raw_json")).alias("_doc"))
    # A column of its own, so that the second parse behind it runs once a record.
    base = base.withColumn("_kind", J.json_kind(F.col("raw_json"), F.col("_doc")))
    kind = F.col("_kind")
    mistyped = F.lit(False)
    for name, jtype in schemas.DECLARED_FIELDS:
        mistyped = mistyped | J.field_mistyped(F.col("_doc"), name, jtype)
    reason = (F.when(kind == J.EMPTY, F.lit("empty"))
              .when(kind == J.MALFORMED, F.lit("malformed"))
              .when(kind.isin(J.NULL_VALUE, J.NOT_OBJECT), F.lit("not_object"))
              .when(mistyped, F.lit("mistyped")))
    staged = base.select(*refine.COORDINATES[:3], "raw_json",
                         F.inline(F.array(F.struct(reason.alias("reason")))))
    return staged.where(F.col("reason").isNotNull()).distinct()


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset span and unused offsets, time span,
    tombstones and keyless records."""
    rows = records.select("topic", "partition", "offset", "timestamp",
                          F.col("value").isNull().alias("_tomb"),
                          F.col("key").isNull().alias("_keyless")).distinct()
    out = rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count_if("_tomb").alias("tombstones"), F.count_if("_keyless").alias("keyless"))
    return out.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                      .alias("offset_gaps"),
                      "first_timestamp", "last_timestamp", "tombstones", "keyless")


def hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Record keys holding at least ``min_share`` of all records; keys compare as
    bytes, NULL and empty keys are separate groups."""
    rows = records.select("topic", "partition", "offset", "key").distinct()
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("records"),
                                      F.count_distinct("partition").alias("partitions"))
    out = per_key.select(J.utf8_text(F.col("key")).alias("record_key"), "records",
                         (F.col("records") / total).cast("double").alias("share"), "partitions")
    return out.where(F.col("records") >= F.lit(min_share) * total)


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records whose key and non-NULL value equal those of an earlier offset of the
    same topic partition, with the first offset of that content.

    Content is grouped by a SHA-256 digest first, so only the narrow digest is
    shuffled for every record; groups with more than one offset are then confirmed on
    the exact bytes."""
    rows = (records.where(F.col("value").isNotNull())
            .select("topic", "partition", "offset", "key", "value"))
    digest = rows.select("topic", "partition", "offset", "key",
                         F.sha2(F.col("value"), 256).alias("_digest"),
                         F.length("value").alias("_len")).distinct()
    groups = digest.groupBy("topic", "partition", "key", "_digest", "_len").agg(
        F.count(F.lit(1)).alias("_n"))
    candidates = groups.where(F.col("_n") > 1).drop("_n").alias("c")
    d = digest.alias("d")
    cand_rows = d.join(candidates, on=[F.col("d.topic") == F.col("c.topic"),
                                       F.col("d.partition") == F.col("c.partition"),
                                       F.col("d._digest") == F.col("c._digest"),
                                       F.col("d._len") == F.col("c._len"),
                                       F.col("d.key").eqNullSafe(F.col("c.key"))], how="inner") \
        .select(F.col("d.topic").alias("topic"), F.col("d.partition").alias("partition"),
                F.col("d.offset").alias("offset"))
    full = rows.join(cand_rows, on=["topic", "partition", "offset"], how="left_semi").distinct()
    firsts = full.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset")).alias("f")
    a = full.alias("a")
    joined = a.join(firsts, on=[F.col("a.topic") == F.col("f.topic"),
                                F.col("a.partition") == F.col("f.partition"),
                                F.col("a.key").eqNullSafe(F.col("f.key")),
                                F.col("a.value") == F.col("f.value")], how="inner")
    return (joined.where(F.col("a.offset") > F.col("f.first_offset"))
            .select(F.col("a.topic").alias("kafka_topic"), F.col("a.partition").alias("kafka_partition"),
                    F.col("a.offset").alias("kafka_offset"), F.col("f.first_offset")))


DECLARED_NAMES = [name for name, _ in schemas.DECLARED_FIELDS]


def schema_drift_fields(records: DataFrame) -> DataFrame:
    """Top-level field names the parsing schema does not declare, with the records
    whose object carries them and their share of all object records."""
    base = refine.decoded(records).select(
        *refine.COORDINATES[:3], "raw_json", J.wrapped_parse(F.col("raw_json")).alias("_doc"))
    kind = J.json_kind(F.col("raw_json"), F.col("_doc"))
    keys = F.map_keys(F.try_variant_get(F.col("_doc"), "$[0]", "map<string,variant>"))
    staged = base.select(*refine.COORDINATES[:3],
                         F.inline(F.array(F.struct(kind.alias("kind"), keys.alias("keys")))))
    objects = staged.where(F.col("kind") == J.OBJECT).select(
        *refine.COORDINATES[:3], "keys").distinct()
    # One pass: every object adds one NULL entry, whose count is the object total.
    fields = objects.select(F.explode(F.concat(
        F.filter("keys", lambda k: ~k.isin(DECLARED_NAMES)), F.array(F.lit(None).cast("string"))))
        .alias("field_name"))
    counts = fields.groupBy("field_name").agg(F.count(F.lit(1)).alias("records")).checkpoint()
    total = counts.where(F.col("field_name").isNull()).agg(F.max("records")).scalar()
    return (counts.where(F.col("field_name").isNotNull())
            .withColumn("share", (F.col("records") / total).cast("double")))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (Spark has no built-in normaliser)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normal_title(title: Column) -> Column:
    """A title in NFC with every '_' replaced by a space."""
    return F.replace(nfc(title), F.lit("_"), F.lit(" "))


def title_variants(silver: DataFrame) -> DataFrame:
    """Pages reached under two or more raw spellings that differ only by Unicode form
    or underscores.  Titles are counted per host first, so the normaliser sees each
    distinct spelling once."""
    spellings = (silver.where(F.col("server_name").isNotNull() & F.col("article_title").isNotNull())
                 .groupBy("server_name", "article_title").agg(F.count(F.lit(1)).alias("_edits")))
    normal = spellings.withColumn("normal_title", normal_title(F.col("article_title")))
    out = normal.groupBy("server_name", "normal_title").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_edits").cast("long").alias("edits"))
    return out.where(F.col("spellings") >= 2)


# Ship this module's Python helpers to executors by value, so tasks need not import
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
