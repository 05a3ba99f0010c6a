"""Exact nearest-rank quantiles per group by distributed radix selection.

Sorting a group's values in one task would put a hot group (a host with a third of
all rows) on one executor.  Instead the target rank is located digit by digit: each
pass counts, per group and target, the values sharing the prefix found so far by
their next 16 bits (a distributed aggregation), and a small ordered pass over at most
65,536 digit counts picks the digit holding the target rank.  Four passes resolve a
64-bit value exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16
_SIGN = -(1 << 63)


def _digit(value, level: int):
    shift = 64 - _BITS * (level + 1)
    return F.shiftrightunsigned(F.col(value).bitwiseXOR(F.lit(_SIGN)), shift).bitwiseAND(
        F.lit((1 << _BITS) - 1))


def _prefix(value, level: int):
    if level == 0:
        return F.lit(0).cast("long")
    shift = 64 - _BITS * level
    return F.shiftrightunsigned(F.col(value).bitwiseXOR(F.lit(_SIGN)), shift)


def nearest_rank(values: DataFrame, group: list[str], value: str, probs: dict[str, float],
                 maximum: str | None = None) -> DataFrame:
    """Per group: ``events`` (count), optionally the largest value as ``maximum``,
    and for each name in ``probs`` the smallest value v with at least p of the
    group's values <= v."""
    rows = values.where(F.col(value).isNotNull()).select(*group, value).checkpoint()
    extra = [F.max(value).alias(maximum)] if maximum else []
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("events"), *extra).checkpoint()
    targets = None
    for name, p in probs.items():
        t = counts.select(*group, F.lit(name).alias("_q"),
                          F.greatest(F.lit(1), F.ceil(F.col("events") * F.lit(p))).cast("long").alias("_rank"))
        targets = t if targets is None else targets.unionByName(t)
    state = targets.withColumn("_pfx", F.lit(0).cast("long"))
    for level in range(64 // _BITS):
        wanted = state.select(*group, "_pfx").distinct()
        tagged = rows.select(*group, _prefix(value, level).alias("_pfx"), _digit(value, level).alias("_d"))
        tagged = tagged.join(wanted, [*group, "_pfx"], "left_semi")
        hist = tagged.groupBy(*group, "_pfx", "_d").agg(F.count(F.lit(1)).alias("_n"))
        cand = state.join(hist, [*group, "_pfx"], "inner")
        within = (Window.partitionBy(*group, "_q").orderBy("_d")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cand = cand.withColumn("_cum", F.sum("_n").over(within))
        chosen = cand.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_n") < F.col("_rank")))
        state = chosen.select(*group, "_q",
                              (F.col("_rank") - (F.col("_cum") - F.col("_n"))).alias("_rank"),
                              (F.shiftleft(F.col("_pfx"), _BITS).bitwiseOR(F.col("_d"))).alias("_pfx"))
    resolved = state.select(*group, "_q", F.col("_pfx").bitwiseXOR(F.lit(_SIGN)).alias("_v"))
    pivot = resolved.groupBy(*group).pivot("_q", list(probs)).agg(F.first("_v"))
    return counts.join(pivot, group, "left")
