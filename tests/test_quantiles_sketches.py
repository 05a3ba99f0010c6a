"""Exact radix-select quantiles, heavy hitters and distinct estimates against brute force."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from changeflow.operators import quantiles, sketches


def nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(p * len(ordered))) - 1]


def test_nearest_rank_matches_sorting(spark):
    rng = random.Random(3)
    rows = []
    for g, n in (("a", 1), ("b", 7), ("c", 500)):
        rows += [(g, rng.choice([rng.randint(-10**12, 10**12), rng.randint(-5, 5), -(2**63), 2**63 - 1]))
                 for _ in range(n)]
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in quantiles.nearest_rank(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g].events == len(vals)
        assert got[g].p50 == nearest_rank(vals, 0.5) and got[g].p95 == nearest_rank(vals, 0.95)


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(11)
    items = [f"t{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(30000)] + [None] * 50
    df = spark.createDataFrame([(i,) for i in items], "title string").repartition(6)
    capacity = 200
    top = sketches.heavy_hitters(df, "title", k=10, capacity=capacity).collect()
    truth = Counter(i for i in items if i is not None)
    n = sum(truth.values())
    for r in top:
        assert truth[r.title] - n / (capacity + 1) <= r.estimate <= truth[r.title]
    tenth = sorted(truth.values(), reverse=True)[9]
    returned = {r.title for r in top}
    assert all(t in returned for t, c in truth.items() if c > tenth + 2 * n / (capacity + 1))


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") % 7919).cast("string").alias("v"))
    exact = {g: len({i % 7919 for i in range(20000) if i % 3 == g}) for g in range(3)}
    for r in sketches.distinct_estimate(df, ["g"], "v").collect():
        assert abs(r.estimate - exact[r.g]) / exact[r.g] < 0.05
