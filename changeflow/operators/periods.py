"""Figures of any period of whole hours up to a day, from hourly summaries.

Distinct counts do not add up over hours.  But within a period every title is met for the
first time exactly once: in the hour that no earlier hour of the period shares with it.  So
each hour keeps how many of its titles were last seen 1, 2, ... 23 hours before, or longer
ago.  These few numbers give the exact count for any period of up to a day.

The most changed titles of a period need the titles themselves.  The tenth largest count of
any one of its hours is a bar that a title of the top ten reaches in the whole period, which
leaves few titles per period to rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators import serving

#: Longest period in hours.
LONGEST = 24
HOUR_SECONDS = 3600
#: Rows of titles whose periods are worked out at a time.
SLICE = 2048


def _hour_number(timestamp):
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS).cast("long")


def _time(hour):
    return F.timestamp_seconds(hour * HOUR_SECONDS)


def hourly_counts(silver: DataFrame, key: str, name: str = "edits") -> DataFrame:
    """Silver rows per hour of record time (as hours since 1970) and ``key``."""
    return silver.groupBy(_hour_number("kafka_timestamp").alias("hour"), key).agg(F.count(F.lit(1)).alias(name))


def newcomers(counts: DataFrame, key: str, name: str) -> DataFrame:
    """Per hour an array: of the values of ``key`` in that hour, how many were last there
    1, 2, ... hours before; the last place holds those that were not in the 23 hours before."""
    # A key has at most one row per hour, so a frequent one costs no more than its hours.
    gap = F.col("hour") - F.lag("hour").over(Window.partitionBy(key).orderBy("hour"))
    gaps = counts.select("hour", F.least(F.coalesce(gap, F.lit(LONGEST)), F.lit(LONGEST)).cast("int").alias("gap"))
    per_gap = gaps.groupBy("hour", "gap").agg(F.count(F.lit(1)).alias("n")).groupBy("hour").agg(
        F.map_from_entries(F.collect_list(F.struct("gap", "n"))).alias("by_gap"))
    places = F.sequence(F.lit(1), F.lit(LONGEST))
    return per_gap.select("hour", F.transform(places, lambda g: F.coalesce(F.col("by_gap")[g], F.lit(0))).alias(name))


def hour_summaries(titles: DataFrame, hosts: DataFrame) -> DataFrame:
    """One small row per hour that has edits: hour, edits, new_titles and new_hosts.

    ``titles`` and ``hosts`` are hourly counts.  NULL is a title, but no host."""
    edits = titles.groupBy("hour").agg(F.sum("edits").alias("edits"))
    known = newcomers(hosts.where(F.col("server_name").isNotNull()), "server_name", "new_hosts")
    nothing = F.array_repeat(F.lit(0).cast("long"), LONGEST)
    return (edits.join(newcomers(titles, "article_title", "new_titles"), "hour").join(known, "hour", "left")
            .select("hour", "edits", "new_titles", F.coalesce("new_hosts", nothing).alias("new_hosts")))


def period_kpis(summaries: DataFrame) -> DataFrame:
    """Edits, active hosts and unique titles of every period that starts and ends with edits."""
    reached = summaries.select("*", F.explode(F.sequence(F.col("hour") - LONGEST + 1, F.col("hour"))).alias("start"))

    def new_since_start(column: str):
        # Not seen from the start of the period on: the gap is longer than the hours since then.
        return F.aggregate(F.slice(column, F.col("hour") - F.col("start") + 1, LONGEST), F.lit(0).cast("long"), lambda total, n: total + n)

    rows = reached.select("start", "hour", "edits", new_since_start("new_hosts").alias("hosts"), new_since_start("new_titles").alias("titles"))
    so_far = Window.partitionBy("start").orderBy("hour")
    starts = F.min("hour").over(Window.partitionBy("start"))
    return (rows.select("start", "hour", starts.alias("first"), *(F.sum(c).over(so_far).alias(c) for c in ("edits", "hosts", "titles")))
            .where("first = start")
            .select(_time(F.col("start")).alias("period_start"), _time(F.col("hour") + 1).alias("period_end"),
                    F.col("edits").alias("total_edits"), F.col("hosts").alias("active_languages"), F.col("titles").alias("unique_articles")))


def period_top_titles(titles: DataFrame, k: int = 10) -> DataFrame:
    """The k most changed titles of every period that starts and ends with edits.

    ``titles`` are hourly counts.  They are looked at by the day in which a period starts,
    with the hours of the next day that it can reach."""
    order = [F.col("edits").desc(), F.col("article_title").asc_nulls_last()]
    best = serving.ranked_within(titles, ["hour"], order, k, salt=16, salt_cols=["article_title"])
    bars = best.groupBy("hour").agg(F.coalesce(F.max(F.when(F.col("rank") == k, F.col("edits"))), F.lit(1)).alias("bar"))

    def by_day(rows: DataFrame) -> DataFrame:
        """Each hour in the day that holds it and in the one before, with its place there."""
        own = F.floor(F.col("hour") / LONGEST).cast("long")
        days = rows.withColumn("day", F.explode(F.array(own - 1, own)))
        return days.withColumn("place", (F.col("hour") - F.col("day") * LONGEST).cast("int")).where(F.col("place") < 2 * LONGEST - 1)

    held = by_day(titles).groupBy("day", "article_title").agg(F.collect_list(F.struct("place", "edits")).alias("hours"))
    limits = by_day(bars).groupBy("day").agg(F.collect_list(F.struct("place", "bar")).alias("bars"))

    def grid(rows: list, value: str) -> np.ndarray:
        out = np.zeros((len(rows), 2 * LONGEST), np.int64)
        for i, row in enumerate(rows):
            for hour in row:
                out[i, hour["place"]] = hour[value]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                counts = grid(part.column("hours").to_pylist(), "edits")
                bar = grid(part.column("bars").to_pylist(), "bar")
                for start in range(LONGEST):
                    edits = np.cumsum(counts[:, start:start + LONGEST], axis=1)
                    needed = np.maximum.accumulate(bar[:, start:start + LONGEST], axis=1)
                    # A bar of 0 marks an hour without edits, where no period starts or ends.
                    row, last = np.nonzero((edits >= needed) & (edits > 0) & (bar[:, start, None] > 0) & (bar[:, start:start + LONGEST] > 0))
                    first = part.column("day").to_numpy()[row] * LONGEST + start
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first), pa.array(first + last + 1), part.column("article_title").take(pa.array(row)), pa.array(edits[row, last])],
                        ["start", "stop", "article_title", "edits"])

    able = held.join(limits, "day").mapInArrow(run, "start bigint, stop bigint, article_title string, edits bigint")
    top = serving.ranked_within(able, ["start", "stop"], order, k)
    return top.select(_time(F.col("start")).alias("period_start"), _time(F.col("stop")).alias("period_end"), "rank", "article_title",
                      F.col("edits").alias("total_edits"))
