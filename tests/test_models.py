"""Learned jobs: held-out accuracy of the bot classifier and page suggestions, shape of the forecast."""

import os
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from changeflow.operators import models as M, refine, suggestions
from changeflow.plans import models
from changeflow.sources import tables


def test_bot_classifier_holds_out_a_third_and_ranks_well(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = models.bot_classifier(spark, folder)
    share = scored.where("held_out").count() / scored.count()
    assert 0.25 <= share <= 0.35
    events = refine.parsed_events(tables.broker_records(spark, folder), ["editor_name"])
    labels = M.editor_labels(events.where(F.col("value_kind") == "object")
                             .where(F.col("editor_name").isNotNull()).select(*refine.COORDINATES, "editor_name", "bot")
                             .distinct())
    held = scored.join(labels, "editor_name").where("held_out")
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_probability", labelCol="label").evaluate(held)
    assert auc >= 0.9


def test_forecast_covers_the_next_hour(spark, data_dir):
    out = models.traffic_forecast(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert [r.horizon for r in out] == list(range(1, 61))
    assert all(r.lower_edits <= r.forecast_edits <= r.upper_edits for r in out)


def test_suggestions_follow_the_tastes_of_editors(spark):
    # Made-up editors of six interests; each changed 24 of the 40 pages of their own and one other.
    rng, rows, done = random.Random(8), [], {}
    for i in range(180):
        own = rng.sample(range(40), 24)
        pages = {(f"host{i % 6}", f"page {p}") for p in own} | {(f"host{rng.randrange(6)}", f"page {rng.randrange(40)}")}
        done[f"editor {i}"] = pages
        rows += [(f"editor {i}", *page) for page in pages for _ in range(rng.choice([1, 1, 3]))]
    rows += [(None, "host1", "page 1"), ("nobody", None, "page 1"), ("nobody", "host1", None)]
    edits = spark.createDataFrame(rows, "editor_name string, server_name string, article_title string")
    found: dict[str, list] = {}
    for r in suggestions.page_suggestions(edits).orderBy("editor_name", "rank").collect():
        found.setdefault(r.editor_name, []).append((r.rank, (r.server_name, r.article_title), r.score))
    assert set(found) == set(done)
    hits = 0
    for name, best in found.items():
        assert [rank for rank, _, _ in best] == list(range(1, 11))
        assert not done[name] & {page for _, page, _ in best} and len({page for _, page, _ in best}) == 10
        assert [score for *_, score in best] == sorted((score for *_, score in best), reverse=True)
        hits += sum(page[0] == f"host{int(name.split()[1]) % 6}" for _, page, _ in best)
    assert hits >= 0.9 * 10 * len(done)
    assert suggestions.page_suggestions(edits.limit(0)).collect() == []
