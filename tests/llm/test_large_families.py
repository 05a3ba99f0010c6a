"""Large families of near copies: their members are linked once and not paired again."""

import itertools
import random

import pytest

from changeflow.llm import frames, near_copies


def test_members_of_one_component_are_not_paired_again(spark, monkeypatch):
    sizes = {}
    stored = frames.stored

    def counted(frame, name):
        out = stored(frame, name)
        sizes[name] = out.count()
        return out

    monkeypatch.setattr(frames, "stored", counted)
    base = [f"word{i}" for i in range(200)]  # made-up texts that differ in one word each
    texts = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(0, 200, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in near_copies.components(docs).collect()} == {0}
    assert sizes["units"] == 0


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_members_of_many_components_are_compared_by_their_differences(spark, monkeypatch, width, percent):
    sides = []
    stored = frames.stored

    def counted(frame, name):
        out = stored(frame, name)
        if "side" in out.columns:  # all sides that share a shingle are paired
            sides.extend(r["count"] for r in out.select("shingle", "side").distinct().groupBy("shingle").count().collect())
        return out

    monkeypatch.setattr(frames, "stored", counted)
    rng = random.Random(3)
    base = [f"word{i}" for i in range(150)]  # made-up texts: copies of one with up to 12 words changed
    texts = []
    for i in range(400):
        copy = list(base)
        for _ in range(rng.randrange(13)):
            copy[rng.randrange(150)] = f"new{rng.randrange(10_000)}"
        texts.append(copy)
    for copy in texts[:40]:  # some have near copies of their own, far from all others
        copy = list(copy)
        copy[rng.randrange(150)] = "other"
        texts.append(copy)
    rng.shuffle(texts)
    sets = [{tuple(t[i:i + width]) for i in range(len(t) - width + 1)} for t in texts]
    component = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if component[i] != component[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    assert len(set(component)) > 100
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_copies.components(docs, width, percent).collect()}
    assert found == dict(enumerate(component))
    assert max(sides) < 64


def test_steps_of_few_rows_are_written_in_few_files(spark, monkeypatch):
    files = {}
    stored = frames.stored

    def counted(frame, name):
        out = stored(frame, name)
        files[name] = max(files.get(name, 0), len(out.inputFiles()))
        return out

    monkeypatch.setattr(frames, "stored", counted)
    texts = [f"made up text {i // 2} with words {i // 2 * 7} of its own {i // 2 * 11}" for i in range(200)]
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        found = {r.doc_id: r.component_id for r in near_copies.components(docs).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {i: i // 2 * 2 for i in range(200)}
    assert {files[name] for name in ("common-shingles", "classes", "leaders", "members", "labelled", "found")} == {1}
