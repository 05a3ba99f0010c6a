"""Small broker records and feed frames built by the tests.

All page titles, hosts, users and payloads here are made up for the tests; some are
deliberately malformed."""

from __future__ import annotations

import datetime as dt

from changeflow import schemas

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# offset, batch, record time, value (None is a tombstone)
EDGE_RECORDS = [
    (0, 0, "2024-01-01 10:00:05", '{"id":1,"type":"edit","namespace":0,"title":"Paris","comment":"typo","timestamp":1704103203,"user":"u1","bot":false,"minor":true,"patrolled":true,"length":{"old":100,"new":150},"revision":{"old":10,"new":11},"server_name":"fr.pedia.test","ingestion_timestamp":"2024-01-01T10:00:04.500000+00:00"}'),
    (1, 0, "2024-01-01 10:00:06", '{"id":2,"type":"edit","namespace":0,"title":"Paris","bot":true,"server_name":"fr.pedia.test"}'),
    (2, 0, "2024-01-01 10:00:07", '{"id":3,"type":"edit","namespace":0,"title":"Paris","minor":false,"length":{"old":200,"new":180},"server_name":"en.pedia.test"}'),
    (3, 0, "2024-01-01 10:00:08", '{"id":4,"type":"new","namespace":0,"title":"Lyon","bot":false,"minor":false,"patrolled":false,"length":{"new":40},"server_name":"fr.lexicon.test"}'),
    (4, 1, "2024-01-01 10:00:59.999", '{"id":5,"type":"categorize","namespace":14,"title":"Category:Été","bot":false,"server_name":"commons.media.test"}'),
    (5, 1, "2024-01-01 10:01:00", '{"id":6,"type":"edit","namespace":0,"title":"Paris","bot":false,"minor":false,"patrolled":true,"length":{"old":150,"new":150},"server_name":"fr.pedia.test"}'),
    (6, 1, "2024-01-01 10:01:01", '{"type":"log","namespace":-1,"bot":false,"extra":{"a":[1,2]}}'),
    (7, 1, "2024-01-01 10:03:00", "{bad"),
    (8, 1, "2024-01-01 10:03:01", None),
    (9, 2, "2024-01-01 10:03:10", '{"id":9,"type":"edit","namespace":"x","title":"Lyon","bot":"true","length":{"old":40,"new":45},"server_name":"fr.pedia.test"}'),
]

TOPIC = "changes-raw"


def edge_records(spark, copies: bool = True):
    """The ten edge records on one partition; with ``copies`` offset 2 and the
    tombstone appear twice, as a re-read landed chunk would leave them."""
    rows = []
    for offset, _, ts, value in EDGE_RECORDS:
        rows.append((None if value is None else b"k", None if value is None else value.encode("utf-8"),
                     TOPIC, 0, offset, at(ts)))
    if copies:
        rows += [r for r in rows if r[4] in (2, 8)]
    return spark.createDataFrame(rows, schemas.BROKER_RECORD)


def edge_offsets(spark):
    """Offsets log of the edge records: batches 0, 1, 2 read offsets 0-3, 4-8, 9."""
    planned = at("2024-01-01 10:05:00")
    rows = [(0, TOPIC, 0, 0, 4, planned), (1, TOPIC, 0, 4, 9, planned), (1, TOPIC, 0, 4, 9, planned),
            (2, TOPIC, 0, 9, 10, planned)]
    return spark.createDataFrame(rows, schemas.BATCH_OFFSETS)


# Admission payloads: (payload, expected outcome)
ADMISSION_PAYLOADS = [
    ("", "skipped"), ("   ", "skipped"), ("\t", "skipped"),
    ("{bad", "rejected"), ("[1]", "rejected"), ("42", "rejected"), ("null", "rejected"),
    ('{"title":null}', "rejected"), ('{"title":7}', "rejected"),
    ('{"type":"log"}', "sent"), ('{"title":"Été","x":{"y":1}}', "sent"),
    ('{"title":"A","ingestion_timestamp":"old"}', "sent"),
]


def admission_frames(spark):
    rows = []
    for i, (payload, _) in enumerate(ADMISSION_PAYLOADS):
        block = f"event: message\nid: {i}\ndata: {payload}" if payload else "event: message\nid: {i}"
        if payload == "":
            block = f"event: message\nid: {i}\ndata:"
        rows.append((i, "collector/test.sse", at("2024-01-01 10:00:00") + dt.timedelta(seconds=i), block))
    return spark.createDataFrame(rows, schemas.FEED_FRAME)
