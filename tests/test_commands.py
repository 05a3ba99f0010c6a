"""The command line: the live flow from a folder of records to the dashboard page."""

import pytest

from changeflow.__main__ import main
from changeflow.plans import dashboard
from changeflow.session import storage_settings
from changeflow.sources import feed
from changeflow.streaming.replay import topic_records
from records import edge_records


def test_live_flow_fills_the_page_and_resumes(spark, scratch, capsys):
    records = topic_records(edge_records(spark))
    command = ["live", f"{scratch}/tables", f"{scratch}/checkpoint", "--folder", f"{scratch}/topic", "--seconds", "0"]
    for part, edits in (("offset < 4", 3), ("offset >= 4", 8)):
        records.where(part).write.mode("append").parquet(f"{scratch}/topic")
        assert main(command) == 0
        page = {(r.section, r.label): r.value for r in dashboard.live_page(spark, f"{scratch}/tables").collect()}
        assert page["kpi", "total_edits"] == edits
    assert page["top_articles", "Paris"] == 3
    main(["page", f"{scratch}/tables"])
    assert "total_edits" in capsys.readouterr().out


def test_connection_options():
    assert feed.kafka_source_options("b:1", "t", max_offsets_per_trigger=5) == {
        "kafka.bootstrap.servers": "b:1", "subscribe": "t", "startingOffsets": "latest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "5"}
    assert feed.kafka_sink_options("b:1", "t") == {
        "kafka.bootstrap.servers": "b:1", "topic": "t", "kafka.acks": "all", "kafka.retries": "3", "kafka.max.block.ms": "10000"}
    assert storage_settings() == {}
    assert storage_settings("http://store:9000", True) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store:9000", "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false"}


def test_unknown_jobs_are_refused():
    with pytest.raises(SystemExit):
        main(["run", "nothing", "/nowhere"])
