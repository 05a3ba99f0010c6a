"""Feed admission on the twelve made-up payloads: 3 skipped, 6 rejected, 3 sent."""

import json

from pyspark.sql import functions as F
from changeflow.operators import admission
from changeflow.schemas import FEED_FRAME
from records import ADMISSION_PAYLOADS, admission_frames, at


def test_outcomes_and_counts(spark):
    decisions = admission.decided(admission_frames(spark))
    got = [r.outcome for r in decisions.orderBy("frame_id").collect()]
    assert got == [o for _, o in ADMISSION_PAYLOADS]
    counts = admission.counts(decisions).first()
    assert (counts.blocks, counts.skipped, counts.errors, counts.sent, counts.last_title) == (12, 3, 6, 3, "A")
    reasons = {r.frame_id: r.reason for r in admission.rejects(decisions).collect()}
    assert reasons == {3: "invalid_json", 4: "not_object", 5: "not_object", 6: "not_object",
                       7: "bad_title", 8: "bad_title"}


def test_stamped_records(spark):
    now = F.timestamp_micros(F.lit(1704103204 * 1_000_000))
    sent = {r.frame_id: r for r in admission.stamped(admission.decided(admission_frames(spark)), now).collect()}
    assert sent[9].record_key == bytearray(b"")
    assert sent[10].record_key == bytearray("Été".encode("utf-8"))
    body = json.loads(sent[10].payload)
    assert body == {"title": "Été", "x": {"y": 1}, "ingestion_timestamp": "2024-01-01T10:00:04+00:00"}
    assert json.loads(sent[11].payload)["ingestion_timestamp"] == "2024-01-01T10:00:04+00:00"


def test_capture_files_read_as_text(spark, scratch):
    from changeflow.operators import admission
    from changeflow.sources import feed
    # Made-up capture file with CRLF line ends, a comment block and a heartbeat.
    body = 'event: message\r\nid: 1\r\ndata: {"title":"A"}\r\n\r\n:ok\r\n\r\nevent: message\r\ndata: \r\n\r\n'
    with open(f"{scratch}/c.sse", "w", newline="") as handle:
        handle.write(body)
    blocks = feed.read_capture_files(spark, f"{scratch}/c.sse").orderBy("block_index")
    got = [(r.payload, r.heartbeat) for r in admission.payloads(blocks).collect()]
    assert got == [('{"title":"A"}', False), (None, True), ("", True)]


def test_admit_capture_files_publishes_records(spark, scratch):
    from changeflow.plans import feed as feed_jobs
    # Made-up capture file: one event with a title, one heartbeat, one broken payload.
    body = 'event: message\ndata: {"title":"A","type":"edit"}\n\nevent: message\ndata:  \n\ndata: {bad\n\n'
    with open(f"{scratch}/c.sse", "w") as handle:
        handle.write(body)
    counts = feed_jobs.admit_capture_files(spark, f"{scratch}/c.sse", f"{scratch}/out").first()
    assert (counts.blocks, counts.skipped, counts.errors, counts.sent, counts.last_title) == (3, 1, 1, 1, "A")
    published = spark.read.parquet(f"{scratch}/out/published").collect()
    assert [bytes(r.key) for r in published] == [b"A"] and published[0].topic == "rc-changes"


def test_stamping_keeps_all_other_text(spark):
    # Made-up objects with numbers beyond any numeric type and stamps in odd places.
    payloads = ['{"a": 123456789012345678901234567890123456789012, "b": 1e400}', "{ }", ' {"ingestion_timestamp" : "o,}\\"ld", "n": 1e400}\n',
                '{"x": {"ingestion_timestamp": 1}}', '{"ingestion_timestamp": null, "x": "\\"ingestion_timestamp\\""}',
                '{"ingestion_timestamp": {"a": 1}, "y": 2}', '{"ingestion_timestamp": 5, "x": {"ingestion_timestamp": 6}}']
    frames = spark.createDataFrame([(i, "f", at("2024-01-01 00:00:00"), "data: " + p.replace("\n", "")) for i, p in enumerate(payloads)], FEED_FRAME)
    now, stamp = F.timestamp_micros(F.lit(0)), {"ingestion_timestamp": "1970-01-01T00:00:00+00:00"}
    sent = {r.frame_id: r.payload for r in admission.stamped(admission.decided(frames), now).collect()}
    for i, payload in enumerate(payloads):
        assert json.loads(sent[i], parse_float=str) == json.loads(payload, parse_float=str) | stamp


def test_captures_are_taken_once_whatever_breaks_off(spark, scratch, monkeypatch):
    from changeflow.streaming import captures, medallion
    # Made-up captures: five files with an event each, a repeated block and a broken payload.
    blocks = [('data: {"title": "%s", "type": "edit", "namespace": 0}' % f, f) for f in "abcdea"] + [("data: {bad", "c")]
    rows = [(i, f"{f}.sse", at("2024-01-01 00:00:00"), block) for i, (block, f) in enumerate(blocks)]
    frames = spark.createDataFrame(rows, FEED_FRAME)
    write, calls = medallion.write_batch, []

    def failing(batch, number, root):
        if number == 1 and not calls:
            calls.append(number)
            raise RuntimeError("lost")
        write(batch, number, root)

    monkeypatch.setattr(medallion, "write_batch", failing)
    try:
        captures.take(frames.where("capture_file < 'e'"), scratch, files=2)
    except RuntimeError:
        pass
    assert calls and medallion.read(spark, scratch, "bronze").count() == 3
    for _ in range(2):
        captures.take(frames, scratch, files=2)
        assert sorted(r.kafka_offset for r in medallion.read(spark, scratch, "bronze").collect()) == [0, 1, 2, 3, 4, 5]
        assert [r.frame_id for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [6]
