"""Streaming queries over replayed records: the medallion writer, failures, restarts, rankings."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from changeflow.operators import refine, revisions, rollups
from changeflow.schemas import BROKER_RECORD
from changeflow.sources import lake
from changeflow.streaming import medallion, pages, ranking, windows
from changeflow.streaming.replay import incoming_files, replay, topic_records
from records import at, edge_records


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_write_batch_twice_changes_nothing(spark, scratch):
    batch = topic_records(edge_records(spark))
    for _ in range(2):
        medallion.write_batch(batch, 7, scratch)
        for name in medallion.TABLES:
            assert medallion.read(spark, scratch, name).select("batch_id").distinct().collect() == [(7,)]
        assert medallion.read(spark, scratch, "bronze").count() == 10
        assert medallion.read(spark, scratch, "silver").count() == 8
    articles = medallion.read(spark, scratch, "gold/top_articles")
    assert {r.article_title: r.total_edits for r in articles.collect()}["Paris"] == 3


def test_empty_batch_writes_nothing(spark, scratch):
    medallion.write_batch(spark.createDataFrame([], BROKER_RECORD), 0, scratch)
    assert medallion.last_finished(spark, scratch) == -1
    assert not lake.exists(spark, f"{scratch}/bronze")


@pytest.mark.parametrize("failing", ["silver", "gold/edits_timeseries"])
def test_a_batch_that_fails_between_two_tables_shows_in_none(spark, scratch, monkeypatch, failing):
    records = topic_records(edge_records(spark))
    early, late = records.where("offset < 4"), records.where("offset >= 4")
    topic, root, checkpoint = (f"{scratch}/{x}" for x in ("topic", "tables", "checkpoint"))
    early.write.parquet(topic)
    medallion.start(incoming_files(spark, topic), root, checkpoint).awaitTermination()
    before = rows_of(medallion.contents(spark, root))
    late.write.mode("append").parquet(topic)

    write = lake.write_partitions

    def broken(df, path, keys):
        if path.endswith(failing):
            raise RuntimeError("lost")
        write(df, path, keys)

    with monkeypatch.context() as patched:
        patched.setattr(lake, "write_partitions", broken)
        with pytest.raises(StreamingQueryException):
            medallion.start(incoming_files(spark, topic), root, checkpoint).awaitTermination()
    assert rows_of(medallion.contents(spark, root)) == before
    medallion.start(incoming_files(spark, topic), root, checkpoint).awaitTermination()
    medallion.write_batch(records, 0, f"{scratch}/whole")
    assert rows_of(medallion.contents(spark, root)) == rows_of(medallion.contents(spark, f"{scratch}/whole"))


def test_timed_trigger_keeps_running_until_stopped(spark, scratch):
    topic_records(edge_records(spark)).write.parquet(f"{scratch}/topic")
    query = medallion.start(incoming_files(spark, f"{scratch}/topic"), f"{scratch}/t", f"{scratch}/c", trigger_seconds=1)
    query.processAllAvailable()
    assert query.isActive and medallion.read(spark, f"{scratch}/t", "bronze").count() == 10
    query.stop()


def test_ranking_over_slices_equals_one_pass_and_survives_restarts(spark, scratch):
    replay(edge_records(spark), f"{scratch}/topic", 4, lambda r: ranking.running_top(r, f"{scratch}/ranking", f"{scratch}/ckpt", 3))
    final = [(r.article_title, r.total_edits) for r in ranking.latest_ranking(spark, f"{scratch}/ranking").orderBy("rank").collect()]
    assert final == [("Paris", 3), ("Lyon", 2), (None, 2)]
    assert spark.read.parquet(f"{scratch}/ranking").select("batch_id").distinct().count() >= 2
    assert not lake.exists(spark, f"{scratch}/topic")


def test_a_title_enters_the_ranking_late(spark, scratch):
    counts = lambda **totals: spark.createDataFrame(list(totals.items()), "article_title string, total_edits bigint")
    ranking.write_ranking(counts(A=3, B=2, C=1), 0, scratch, 2)
    for _ in range(2):  # a repeated batch changes nothing
        ranking.write_ranking(counts(C=4, D=1), 1, scratch, 2)
        assert [tuple(r) for r in ranking.latest_ranking(spark, scratch).orderBy("rank").collect()] == [(1, "C", 4), (2, "A", 3)]


def test_medallion_totals_equal_one_pass(spark, scratch):
    records = edge_records(spark)
    replay(records, f"{scratch}/topic", 3, lambda r: medallion.start(r, f"{scratch}/t", f"{scratch}/c"))
    merged = rollups.ARTICLES.merge(medallion.read(spark, f"{scratch}/t", "gold/top_articles"))
    assert rows_of(merged) == rows_of(rollups.ARTICLES.partial(refine.silver_rows(records, ["article_title"])))


def page_records(spark, events):
    """Made-up revisions (title, revision, length) as records in the given order."""
    rows = [(b"k", f'{{"title": "{t}", "server_name": "h", "revision": {{"new": {r}}}, "length": {{"new": {n}}}}}'.encode(), "t", 0, i, at("2024-01-01 10:00:00"))
            for i, (t, r, n) in enumerate(events)]
    return spark.createDataFrame(rows, BROKER_RECORD)


def test_pages_keep_their_newest_revision_for_any_cuts(spark, scratch):
    events = [("A", 5, 50), ("B", 1, 10), ("A", 4, 40), ("B", 2, 20), ("A", 5, 51), ("B", 1, 11), ("C", 9, 90), ("B", 3, "null")]
    records = page_records(spark, events)
    expected = [("A", 5, 50), ("B", 3, None), ("C", 9, 90)]
    for cut in (1, 3, 8):
        table = pages.page_table(spark, f"{scratch}/{cut}")
        for number in [*range(0, 8, cut)]:
            for _ in range(2):  # repeated after a failure
                table = pages.page_table(spark, f"{scratch}/{cut}") if number % 2 else table
                table.add(revisions.page_revisions(records.where(F.col("offset").between(number, number + cut - 1))), number)
        assert rows_of(table.rows().select("article_title", "revision", "text_size")) == expected
        assert len(table.manifest()["runs"]) <= 3


def test_watermark_drops_late_rows(spark, scratch):
    # Made-up events in four record-time slices.  The last one's event time is far
    # behind the watermark, which Spark applies to late rows one micro-batch after
    # it advances, so that row is dropped and its window keeps its count.
    events = [(1704103200, "2024-01-01 10:00:00"), (1704106800, "2024-01-01 10:40:00"),
              (1704108600, "2024-01-01 11:20:00"), (1704103230, "2024-01-01 12:00:00")]
    rows = [(b"k", f'{{"id":{i},"title":"T","timestamp":{t}}}'.encode(), "t", 0, i, at(ts))
            for i, (t, ts) in enumerate(events)]
    records = spark.createDataFrame(rows, BROKER_RECORD)
    replay(records, f"{scratch}/topic", 4, lambda r: windows.run_windowed(r, f"{scratch}/w", f"{scratch}/c"))
    counts = {r.window_start.strftime("%H:%M"): r.edits for r in windows.final_counts(spark, f"{scratch}/w").collect()}
    assert counts == {"10:00": 1, "11:00": 1, "11:30": 1}


def test_root_refuses_a_second_checkpoint(spark, scratch):
    lake.claim_root(spark, f"{scratch}/t", f"{scratch}/c1")
    lake.claim_root(spark, f"{scratch}/t", f"{scratch}/c1")
    with pytest.raises(ValueError):
        lake.claim_root(spark, f"{scratch}/t", f"{scratch}/c2")
