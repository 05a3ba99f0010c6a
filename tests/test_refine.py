"""Parsing, Bronze, Silver and Gold partials on small records built here."""

from pyspark.sql import functions as F

from changeflow.functions import clock
from changeflow.operators import batches, refine, rollups, serving
from records import edge_offsets, edge_records


def test_bronze_keeps_every_record_once(spark):
    bronze = refine.bronze_events(edge_records(spark)).collect()
    assert len(bronze) == 10
    tomb = [r for r in bronze if r.kafka_offset == 8][0]
    assert tomb.raw_json is None and tomb.kafka_key is None


def test_silver_rows_and_fields(spark):
    silver = {r.kafka_offset: r for r in refine.silver_events(edge_records(spark)).collect()}
    assert sorted(silver) == [0, 2, 3, 4, 5, 6, 7, 9]
    first = silver[0]
    assert first.event_id == "1" and first.size_change == 50 and first.is_minor_edit is True
    assert silver[2].size_change == -20 and silver[2].is_patrolled is None
    assert silver[3].size_change is None and silver[3].text_size_after == 40
    assert silver[4].article_title == "Category:Été"
    assert silver[6].article_title is None and silver[6].namespace_id == -1
    assert all(v is None for k, v in silver[7].asDict().items() if not k.startswith("kafka_"))
    assert silver[9].namespace_id is None and silver[9].article_title == "Lyon"


def test_rankings_and_kpis(spark):
    silver = refine.silver_rows(edge_records(spark), ["article_title", "server_name", "kafka_timestamp"])
    totals = rollups.ARTICLES.partial(silver)
    top = serving.ranked(totals, [F.col("total_edits").desc(), F.col("article_title").asc_nulls_last()], 10)
    assert [(r.article_title, r.total_edits) for r in top.orderBy("rank").collect()] == [
        ("Paris", 3), ("Lyon", 2), (None, 2), ("Category:Été", 1)]
    hosts = rollups.HOSTS.partial(silver)
    order = [F.col("edit_count").desc(), F.col("wiki_language").asc()]
    assert [(r.wiki_language, r.edit_count) for r in serving.ranked(hosts, order, 20).orderBy("rank").collect()] == [
        ("fr.pedia.test", 3), ("commons.media.test", 1), ("en.pedia.test", 1), ("fr.lexicon.test", 1)]
    batched = batches.assign_batches(silver, edge_offsets(spark))
    kpis = serving.dashboard_kpis(batched).first()
    assert (kpis.total_edits, kpis.unique_articles, kpis.active_languages, kpis.time_points,
            kpis.distinct_minutes) == (8, 4, 4, 5, 3)


def test_minute_partials_merge_across_batches(spark):
    silver = refine.silver_rows(edge_records(spark), ["kafka_timestamp"])
    batched = batches.assign_batches(silver, edge_offsets(spark))
    partials = rollups.MINUTES.partial(batched, by=["batch_id"])
    assert partials.count() == 5
    merged = {r.minute.strftime("%H:%M"): r.edits_per_minute for r in rollups.MINUTES.merge(partials).collect()}
    assert merged == {"10:00": 4, "10:01": 2, "10:03": 2}


def test_namespace_measures_keep_sql_nulls(spark):
    silver = refine.silver_rows(edge_records(spark), rollups.GOLD_INPUTS["metrics_by_wiki"])
    batched = batches.assign_batches(silver, edge_offsets(spark))
    merged = rollups.NAMESPACES.merge(rollups.NAMESPACES.partial(batched, by=["batch_id"]))
    rows = {(r.namespace_id, r.change_type): r for r in merged.collect()}
    edit = rows[(0, "edit")]
    assert (edit.event_count, edit.minor_edits, edit.patrolled_edits, edit.total_size_delta,
            edit.total_chars_after, edit.minor_edit_count, edit.patrolled_edit_count) == (3, 1, 2, 30, 480, 1, 2)
    assert rows[(0, "new")].total_size_delta is None and rows[(0, "new")].total_chars_after == 40
    log = rows[(-1, "log")]
    assert log.minor_edits is None and log.minor_edit_count == 0 and log.namespace_label == "-1"
    assert rows[(None, "edit")].total_size_delta == 5
    assert rows[(None, None)].event_count == 1
    one_pass = rollups.NAMESPACES.partial(batched)
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_iso_stamp_formats(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:04+00:00",), ("2024-01-01T10:00:04.5+00:00",),
                                ("2024-01-01T12:00:04.123456+02:00",), ("old",)], "s string")
    got = [r.t for r in df.select(F.unix_micros(clock.parse_iso_stamp(F.col("s"))).alias("t")).collect()]
    base = 1704103204 * 1_000_000
    assert got == [base, base + 500_000, base + 123_456, None]
    stamped = spark.range(1).select(clock.iso_utc_text(F.timestamp_micros(F.lit(base))).alias("a"),
                                    clock.iso_utc_text(F.timestamp_micros(F.lit(base + 5))).alias("b")).first()
    assert stamped.a == "2024-01-01T10:00:04+00:00" and stamped.b == "2024-01-01T10:00:04.000005+00:00"


def test_drop_corrupt_keeps_only_well_typed_objects(spark):
    kept = {r.kafka_offset for r in refine.silver_rows(edge_records(spark), ["article_title"], drop_corrupt=True).collect()}
    assert kept == {0, 2, 3, 4, 5, 6}
