"""Exact lookups of integer points in half-open intervals, by bucketed equi-join.

Intervals are grouped by length, each group with buckets about as wide as its intervals,
so that even the longest is listed under few buckets.  A point is looked up once per group
present (sixteen at most) on equality of the bucket, and the interval test keeps the match.
This replaces a range join (which Spark would run as a nested loop) by a hash or
sort-merge join, partitioned like any equi-join, with the small side broadcast only when
adaptive execution measures it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths within one group differ by less than this many binary digits.
GROUP_BITS = 4


def interval_join(points: DataFrame, point: Column, intervals: DataFrame, lo: str, hi: str,
                  keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows of ``points`` with the columns of the interval [lo, hi) holding ``point``.

    ``keys`` pairs (point column, interval column) that must also be equal.  Empty
    intervals are ignored; a point outside every interval is dropped."""
    keys = keys or []
    spans = intervals.where(F.col(hi) > F.col(lo)).withColumn(
        "_ig", F.floor(F.log2(F.col(hi) - F.col(lo)) / GROUP_BITS).cast("int"))
    groups = sorted(r["_ig"] for r in spans.select("_ig").distinct().collect()) or [0]
    first = F.expr(f"shiftright(`{lo}`, _ig * {GROUP_BITS})")
    last = F.expr(f"shiftright(`{hi}` - 1, _ig * {GROUP_BITS})")
    spans = spans.withColumn("_ib", F.explode(F.sequence(first, last))).alias("i")
    tagged = (points.withColumn("_pv", point.cast("long")).withColumn("_pg", F.explode(F.array(*map(F.lit, groups))))
              .withColumn("_pb", F.expr(f"shiftright(_pv, _pg * {GROUP_BITS})")).alias("p"))
    cond = [F.col("p._pg") == F.col("i._ig"), F.col("p._pb") == F.col("i._ib"),
            F.col("p._pv") >= F.col(f"i.{lo}"), F.col("p._pv") < F.col(f"i.{hi}")]
    cond += [F.col(f"p.{a}") == F.col(f"i.{b}") for a, b in keys]
    joined = tagged.join(spans, cond, "inner")
    keep = [F.col(f"p.{c}") for c in points.columns]
    keep += [F.col(f"i.{c}") for c in intervals.columns if c not in points.columns]
    return joined.select(*keep)
