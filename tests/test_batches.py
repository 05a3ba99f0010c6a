"""Records find the batch that read them, however long its range of offsets is."""

from changeflow.operators import batches


def test_catch_up_batch_of_billions_of_offsets(spark):
    log = [(b, "t", 0, b, b + 1) for b in range(20)] + [(20, "t", 0, 20, 3_000_000_020), (21, "t", 0, 3_000_000_020, 3_000_000_020)]
    offsets = spark.createDataFrame(log, "batch_id bigint, topic string, kafka_partition int, start_offset bigint, end_offset bigint")
    places = [0, 19, 20, 1_234_567_890, 3_000_000_019, 3_000_000_020]
    rows = spark.createDataFrame([("t", 0, p) for p in places], "kafka_topic string, kafka_partition int, kafka_offset bigint")
    found = {r.kafka_offset: r.batch_id for r in batches.assign_batches(rows, offsets).collect()}
    assert found == {0: 0, 19: 19, 20: 20, 1_234_567_890: 20, 3_000_000_019: 20}


def test_empty_log(spark):
    offsets = spark.createDataFrame([], "batch_id bigint, topic string, kafka_partition int, start_offset bigint, end_offset bigint")
    rows = spark.createDataFrame([("t", 0, 1)], "kafka_topic string, kafka_partition int, kafka_offset bigint")
    assert batches.assign_batches(rows, offsets).count() == 0
