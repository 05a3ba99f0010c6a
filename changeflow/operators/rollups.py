"""Gold partial aggregates per micro-batch and their merges.

Each Gold table is described once by its keys and additive measures; the per-batch
partial and the merge across batches are both derived from that description, so a
merged answer equals the one-pass answer for any split into batches.  Partials are
never truncated: rankings apply only after the merge.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions import clock


@dataclass(frozen=True)
class GoldTable:
    name: str
    keys: list[str]
    measures: dict[str, object]          # name -> partial aggregate (callable -> Column)
    derived: dict[str, object] = field(default_factory=dict)  # name -> Column from keys
    prepare: object = None               # silver DataFrame -> rows to aggregate

    def partial(self, silver: DataFrame, by: list[str] | None = None) -> DataFrame:
        """One row per (by..., keys...) with the partial measures."""
        rows = self.prepare(silver) if self.prepare else silver
        group = [*(by or []), *self.keys]
        out = rows.groupBy(*group).agg(*[fn().alias(n) for n, fn in self.measures.items()])
        for name, fn in self.derived.items():
            out = out.withColumn(name, fn())
        return out.select(*group, *self.measures, *self.derived)

    def merge(self, partials: DataFrame, by: list[str] | None = None) -> DataFrame:
        """Partials summed per key; SQL sums keep NULL when every input is NULL."""
        group = [*(by or []), *self.keys]
        out = partials.groupBy(*group).agg(*[F.try_sum(n).cast("long").alias(n) for n in self.measures])
        for name, fn in self.derived.items():
            out = out.withColumn(name, fn())
        return out.select(*group, *self.measures, *self.derived)


def _count() -> Column:
    return F.count(F.lit(1))


def _flag_sum(name: str):
    return lambda: F.sum(F.col(name).cast("long"))


def _flag_count(name: str):
    return lambda: F.count_if(F.col(name) == F.lit(True))


def with_minute(silver: DataFrame) -> DataFrame:
    """Silver rows with ``minute``: Kafka record time floored to the UTC minute."""
    return silver.withColumn("minute", clock.minute_of(F.col("kafka_timestamp")))


def with_known_host(silver: DataFrame) -> DataFrame:
    """Rows with a host; ``wiki_language`` is the whole host name."""
    return (silver.where(F.col("server_name").isNotNull())
            .withColumn("wiki_language", F.col("server_name")))


ARTICLES = GoldTable("top_articles", ["article_title"], {"total_edits": _count})

NAMESPACES = GoldTable(
    "metrics_by_wiki", ["namespace_id", "change_type"],
    {
        "event_count": _count,
        "minor_edits": _flag_sum("is_minor_edit"),
        "patrolled_edits": _flag_sum("is_patrolled"),
        "total_size_delta": lambda: F.try_sum("size_change"),
        "total_chars_after": lambda: F.try_sum("text_size_after"),
        "minor_edit_count": _flag_count("is_minor_edit"),
        "patrolled_edit_count": _flag_count("is_patrolled"),
    },
    derived={"namespace_label": lambda: F.col("namespace_id").cast("string")},
)

HOSTS = GoldTable("edits_by_language", ["wiki_language"], {"edit_count": _count},
                  prepare=with_known_host)

MINUTES = GoldTable("edits_timeseries", ["minute"], {"edits_per_minute": _count},
                    prepare=with_minute)

GOLD_TABLES = {t.name: t for t in (ARTICLES, NAMESPACES, HOSTS, MINUTES)}

# Silver columns each Gold table reads.
GOLD_INPUTS = {
    "top_articles": ["article_title"],
    "metrics_by_wiki": ["namespace_id", "change_type", "is_minor_edit", "is_patrolled",
                        "size_change", "text_size_after"],
    "edits_by_language": ["server_name"],
    "edits_timeseries": ["kafka_timestamp"],
}
