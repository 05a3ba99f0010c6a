"""Estimating jobs stay within their stated error against exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from changeflow.functions import clock
from changeflow.operators import refine
from changeflow.plans import activity, gold
from changeflow.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_top_articles(spark, folder):
    exact = {r.article_title: r.total_edits for r in gold.article_totals(spark, folder).collect()
             if r.article_title is not None}
    n = sum(exact.values())
    got = activity.approx_top_articles(spark, folder).orderBy("rank").collect()
    tenth = sorted(exact.values(), reverse=True)[9]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.estimated_edits - exact[r.article_title]) <= 0.001 * n
        assert exact[r.article_title] >= tenth - 0.002 * n
    returned = {r.article_title for r in got}
    assert all(t in returned for t, c in exact.items() if c > tenth + 0.002 * n)


def test_approx_unique_and_editors(spark, folder):
    exact = gold.dashboard_kpis(spark, folder).first().unique_articles
    est = activity.approx_unique_articles(spark, folder).first().articles_estimate
    assert abs(est - exact) <= 0.02 * exact
    silver = refine.silver_rows(tables.broker_records(spark, folder), ["server_name", "editor_name"])
    truth = {r.server_name: r.n for r in silver.where(F.col("server_name").isNotNull()).groupBy("server_name")
             .agg(F.count_distinct("editor_name").alias("n")).collect()}
    for r in activity.approx_distinct_editors(spark, folder).collect():
        assert abs(r.editors_estimate - truth[r.server_name]) <= 0.05 * truth[r.server_name]


def rank_ok(values, v, p):
    """The value is present and some rank it holds lies within 1% of the rows (at
    least one rank, since small groups have no value within 1% of p * rows)."""
    ordered = sorted(values)
    target = p * len(ordered)
    lo = sum(1 for x in ordered if x < v) + 1
    hi = sum(1 for x in ordered if x <= v)
    slack = max(1.0, 0.01 * len(ordered))
    return v in values and (hi >= target - slack and lo <= target + slack)


def test_approx_quantiles_rank_error(spark, folder):
    silver = refine.silver_rows(tables.broker_records(spark, folder),
                                ["namespace_id", "size_change", "server_name", "ingestion_timestamp", "event_timestamp"])
    rows = silver.select("namespace_id", "size_change", "server_name",
                         clock.latency_micros(F.col("ingestion_timestamp"), F.col("event_timestamp")).alias("lat")).collect()
    for r in activity.approx_size_change_quantiles(spark, folder).collect():
        vals = [x.size_change for x in rows if x.namespace_id == r.namespace_id and x.size_change is not None]
        assert r.rows == len(vals)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert rank_ok(vals, q, p)
    for r in activity.approx_latency_quantiles(spark, folder).collect():
        vals = [x.lat for x in rows if x.server_name == r.server_name and x.lat is not None]
        assert r.events == len(vals)
        assert rank_ok(vals, r.p50_us, 0.5) and rank_ok(vals, r.p95_us, 0.95)
