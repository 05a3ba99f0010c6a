"""Hard negatives against sorting all scores, and the bounds that segment summaries give."""

import numpy as np
import pytest

from changeflow.llm import hard_negatives


def brute_force(rows, anchors):
    held = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
            if label is not None and v is not None and None not in v and np.isfinite(v).all()}
    score = lambda a, b: sum(x * y for x, y in zip(held[a][1], held[b][1]))
    out = []
    for anchor in anchors & held.keys():
        order = sorted((i for i in held if i != anchor), key=lambda i: (-score(anchor, i), i))
        for positive in [i for i in order if held[i][0] == held[anchor][0]][:5]:
            p = score(anchor, positive)
            hard = [i for i in order if held[i][0] != held[anchor][0] and 50 * p <= 100 * score(anchor, i) <= 95 * p][:3]
            out += [(anchor, positive, rank, i, p, score(anchor, i)) for rank, i in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("width,spread", [(20, 1.0), (7, 0.2), (64, 0.02)])
def test_negatives_equal_sorting_all_scores(spark, width, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(3, width))
    rows = [(i, int(label), (centres[rng.integers(3)] + spread * rng.normal(size=width)).round(2).tolist())
            for i, label in enumerate(rng.integers(0, 4, 300))]
    rows += [(300, None, [1.0] * width), (301, 1, None), (302, 1, [None] * width), (303, 1, [float("nan")] * width),
             (304, 2, [float("-inf")] * width), (305, 7, [0.5] * width), (306, 1, [0.0] * width), (307, 2, [0.5]), (308, 2, [])]
    rows += [(310 + i, rows[i][1], rows[i][2]) for i in range(40)]  # ties
    table = spark.createDataFrame([(*r, "x") for r in rows], "id bigint, label int, vector array<double>, rank string")
    found = hard_negatives.mine(table.unionAll(table.where("id < 30")), table.where("id % 10 = 0 OR id > 300"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, {i for i, *_ in rows if i % 10 == 0 or i > 300})
    assert hard_negatives.mine(table, table.where("id < 0")).count() == 0


def test_segments_bound_every_score():
    rng = np.random.default_rng(1)
    one, two = (np.floor(256 * rng.normal(size=(50, 37))) for _ in range(2))
    widths = []
    for length in (16, 4, 1):
        (means, spreads), (others, their_spreads) = hard_negatives.summary(one, length), hard_negatives.summary(two, length)
        error = spreads @ their_spreads.T
        assert (np.abs(one @ two.T - means @ others.T) <= error + 1e-6).all()
        widths.append(error.mean())
    assert widths[0] > widths[1] > widths[2] == 0
