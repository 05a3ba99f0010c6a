"""What jobs over the topic shuffle and hold does not depend on how well their columns compress."""

import re

from changeflow import session
from changeflow.operators import graph, quality, revisions
from changeflow.plans import gold, topic
from changeflow.sources import lake
from changeflow.streaming import medallion
from records import edge_records


def test_tasks_group_a_few_megabytes_unless_the_session_says_otherwise(spark):
    before = spark.conf.get(session.TASK_INPUT_CONF)
    try:
        spark.conf.unset(session.TASK_INPUT_CONF)
        session.prepare(spark)
        assert spark.conf.get(session.TASK_INPUT_CONF) == "8m"
        spark.conf.set(session.TASK_INPUT_CONF, "32m")
        session.prepare(spark)
        assert spark.conf.get(session.TASK_INPUT_CONF) == "32m"
    finally:
        spark.conf.set(session.TASK_INPUT_CONF, before)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString() + frame._jdf.queryExecution().sparkPlan().toString()


def test_long_histories_are_followed_inside_tasks(spark, monkeypatch):
    rounds = []
    large_star = graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda *args: rounds.append(1) or large_star(*args))
    links = [("h", "a", i, i + 1) for i in range(2000)] + [("h", "b", 5, 6), ("h", "b", None, 9), ("h", "b", 9, None), ("g", "a", 7, 7), ("g", None, 1, 2)]
    events = spark.createDataFrame(links, "server_name string, article_title string, revision_before bigint, revision_after bigint")
    expected = [("g", "a", 7, 7, 1), ("h", "a", 0, 2000, 2001), ("h", "b", 5, 6, 2), ("h", "b", 9, 9, 1)]
    assert sorted(map(tuple, revisions.chains(events).collect())) == expected
    assert not rounds
    assert sorted(map(tuple, revisions.chains(events, 100).collect())) == expected


def test_first_deliveries_need_one_shuffle(spark, scratch):
    edge_records(spark).write.parquet(f"{scratch}/broker_records.parquet")
    found = topic.dedupe_events(spark, scratch)
    assert sorted(r.kafka_offset for r in found.collect()) == [0, 2, 3, 4, 5, 6, 7, 9]
    assert not re.search("Distinct|Aggregate", _plan(found))


def test_corrupt_values_are_measured_once(spark):
    plan = quality.corrupt_records(edge_records(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("lengthOfJsonArray|json_array_length", plan)) == 1


def test_a_live_batch_is_written_without_gathering_it(spark, scratch, monkeypatch):
    records = edge_records(spark)

    def gathered(*args):
        raise AssertionError("a batch goes to one folder wherever its rows lie")

    monkeypatch.setattr(type(records), "hint", gathered)
    medallion.write_batch(records, 3, scratch)
    assert medallion.read(spark, scratch, "bronze").where("batch_id = 3").count() == 10
    assert medallion.read(spark, scratch, "silver").where("batch_id = 3").count() == 8


def test_copies_in_a_live_batch_are_found_by_their_coordinates(spark, scratch, monkeypatch):
    records = edge_records(spark).dropDuplicates(["topic", "partition", "offset"])
    medallion.write_batch(records.unionAll(records), 0, scratch)

    def shuffled(*args):
        raise AssertionError("a batch without copies needs no shuffle of whole records")

    monkeypatch.setattr(type(records), "distinct", shuffled)
    medallion.write_batch(records, 1, scratch)
    for name in ("bronze", "silver"):
        sizes = {r.batch_id: r["count"] for r in medallion.read(spark, scratch, name).groupBy("batch_id").count().collect()}
        assert sizes[0] == sizes[1] > 0


def test_more_rows_are_written_and_rolled_up_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_TASK", 10)
    rows = spark.range(400).selectExpr("string(id) article_title", "1L total_edits", "id % 4 batch_id")
    assert lake.by_batch(rows).rdd.getNumPartitions() == 80
    lake.write_batches(rows, f"{scratch}/top_articles")

    def gathered(*args):
        raise AssertionError("the number of tasks must not be fixed")

    monkeypatch.setattr(type(rows), "coalesce", gathered)
    found = gold.compact_article_partials(spark, f"{scratch}/top_articles", 2)
    assert {r.batch_id: r["count"] for r in found.groupBy("batch_id").count().collect()} == {2: 300, 3: 100}
