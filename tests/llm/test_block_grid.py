"""Blocks of two sides that meet in the cells of a grid."""

import numpy as np
import pyarrow as pa

from changeflow.llm import frames, hard_negatives, nearest


def test_every_block_meets_every_other_once(spark):
    rows, queries = (spark.range(n).withColumnRenamed("id", "number") for n in (23, 9))

    def run(held: pa.Table, wanted: pa.Table) -> pa.Table:
        pairs = [(a, b) for a in held["number"].to_pylist() for b in wanted["number"].to_pylist()]
        return pa.table([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    found = frames.in_cells(rows, queries, (4, 2), run, "a bigint, b bigint")
    assert sorted(map(tuple, found.collect())) == [(a, b) for a in range(23) for b in range(9)]


def test_no_side_is_sent_whole_to_every_task(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest, "BLOCK", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK", 8)
    rng = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, i % 3, rng.normal(size=5).tolist()) for i in range(200)], "id bigint, label int, vector array<double>")
    nearest.best_matches(rows.where("id % 50 = 0"), rows, 5).explain()
    packed = hard_negatives.packed(rows.selectExpr("id", "cast(label as bigint) label", "vector", "array(0L, 9L) windows"), 8, "vectors")
    hard_negatives.best_in_windows(packed, packed, True, 5).explain()
    assert "Broadcast" not in capsys.readouterr().out
