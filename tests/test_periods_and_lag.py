"""Figures of periods, page histories and consumer lag against plain Python on made-up rows."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.operators import consumer, periods
from records import at


def test_periods_equal_counting_their_rows(spark):
    rng = random.Random(8)
    hours = [100 + h for h in rng.sample(range(80), 35)]
    rows = [(rng.choice(hours), rng.choice(["a", "b", "B", "é", None, *map(str, range(25))]), rng.choice(["x", "y", "z", None])) for _ in range(900)]
    silver = spark.createDataFrame(rows, "hour bigint, article_title string, server_name string").withColumn(
        "kafka_timestamp", F.timestamp_seconds(F.col("hour") * 3600 + 59)).drop("hour")
    titles = periods.hourly_counts(silver, "article_title").checkpoint()
    summaries = periods.hour_summaries(titles, periods.hourly_counts(silver, "server_name"))
    number = lambda time: int(time.replace(tzinfo=at("2024-01-01").tzinfo).timestamp()) // 3600
    kpis, top = {}, defaultdict(list)
    present = {h for h, *_ in rows}
    for start in present:
        for end in present & set(range(start, start + 24)):
            mine = [r for r in rows if start <= r[0] <= end]
            kpis[start, end + 1] = (len(mine), len({s for *_, s in mine if s}), len({t for _, t, _ in mine}))
            best = sorted(Counter(t for _, t, _ in mine).items(), key=lambda x: (-x[1], x[0] is None, x[0] or ""))[:10]
            top[start, end + 1] = [(i, t, n) for i, (t, n) in enumerate(best, 1)]
    found = {(number(r.period_start), number(r.period_end)): tuple(r)[2:] for r in periods.period_kpis(summaries).collect()}
    assert found == kpis
    ranked = defaultdict(list)
    for r in sorted(periods.period_top_titles(titles).collect(), key=lambda r: r["rank"]):
        ranked[number(r.period_start), number(r.period_end)].append(tuple(r)[2:])
    assert ranked == top


def test_lag_counts_what_was_published_and_left(spark):
    rng = random.Random(3)
    cuts = {0: [0, 4, 4, 9, 15, 22, 30], 1: [0, 0, 7, 8, 20, 21, 25]}
    planned = [10, 50, 30, 31, 90, 60]          # some batches were planned out of order
    log = [(b, "t", p, ends[b], ends[b + 1], at("1970-01-01") + (at("1970-01-02") - at("1970-01-01")) * planned[b] / 86400)
           for p, ends in cuts.items() for b in range(6)]
    records = [("t", p, o, rng.randrange(100)) for p, ends in cuts.items() for o in range(ends[-1])]
    frame = spark.createDataFrame(records, "kafka_topic string, kafka_partition int, kafka_offset bigint, s bigint").select(
        "kafka_topic", "kafka_partition", "kafka_offset", F.timestamp_seconds("s").alias("kafka_timestamp"))
    found = consumer.partition_lag(frame, spark.createDataFrame(log + log[:2], schemas.BATCH_OFFSETS))
    expected = [(b, "t", p, cuts[p][b + 1], sum(q == p and o >= cuts[p][b + 1] and s <= planned[b] for _, q, o, s in records))
                for p in cuts for b in range(6)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
