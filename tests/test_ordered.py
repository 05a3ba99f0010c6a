"""Blocked ordered steps and sessions against a single sorted pass."""

import random

from pyspark.sql import functions as F

from changeflow.operators import ordered


def test_previous_value_and_running_max(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), t, t if rng.random() < 0.2 else None)
            for t in rng.sample(range(100000), 400)]
    df = spark.createDataFrame(rows, "k string, t long, s long")
    block = F.floor(F.col("t") / 997)
    got = ordered.running_max(ordered.previous_value(df, ["k"], "t", block, "t", "prev"),
                              ["k"], "t", block, "s", "best").collect()
    for r in got:
        same = sorted(t for k, t, _ in rows if k == r.k)
        i = same.index(r.t)
        assert r.prev == (same[i - 1] if i else None)
        starts = [s for k, t, s in rows if k == r.k and t <= r.t and s is not None]
        assert r.best == (max(starts) if starts else None)


def test_positions_equal_one_sort(spark):
    rng = random.Random(4)
    # One key holds most rows, and values repeat.
    rows = [(rng.choice([1, 1, 1, 1, 2, 3]), rng.randrange(20), name) for name in [None, *range(600)]]
    df = spark.createDataFrame(rows, "k long, n long, name long")
    order = [F.col("n").desc(), F.col("name").asc_nulls_last()]

    def plain(rows):
        return sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or 0))

    whole = ordered.positions(df, order, "place").orderBy("place").collect()
    assert [tuple(r) for r in whole] == [(*r, i) for i, r in enumerate(plain(rows), 1)]
    for key in (1, 2, 3):
        got = ordered.positions(df, order, "place", ["k"]).where(F.col("k") == key).orderBy("place").collect()
        assert [tuple(r) for r in got] == [(*r, i) for i, r in enumerate(plain([r for r in rows if r[0] == key]), 1)]
    assert ordered.positions(df.limit(0), order, "place", ["k"]).collect() == []
