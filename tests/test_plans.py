"""Physical plans: one JSON parse per record, pruned scans, distributed top-k,
no Python on the hot path."""

import os

from changeflow.plans import gold, traffic


def plan_of(df) -> str:
    """The final physical plan, after adaptive execution ran the query."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_top_articles_plan(spark, data_dir):
    plan = plan_of(gold.top_articles(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert plan.count("parseJson") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "key:binary" not in plan


def test_minute_series_plan(spark, data_dir):
    # The minute counts are checkpointed before they are read twice, so the parse
    # runs once, in the checkpoint, and not in either branch of the final plan.
    plan = plan_of(traffic.traffic_series(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("parseJson") == 0
