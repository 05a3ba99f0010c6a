"""Compaction keeps every count, whatever cutoffs are asked for."""

import pytest

from changeflow.plans import gold
from changeflow.sources import lake, merged


def test_a_lower_cutoff_is_refused_and_loses_nothing(spark, scratch):
    path = f"{scratch}/top_articles"
    rows = spark.createDataFrame([("A", 1, b) for b in range(10)], "article_title string, total_edits bigint, batch_id bigint")
    lake.write_table(rows, path, ["batch_id"])
    total = lambda: gold.read_article_partials(spark, path).groupBy().sum("total_edits").first()[0]
    gold.compact_article_partials(spark, path, 7)
    with pytest.raises(ValueError):
        gold.compact_article_partials(spark, path, 3)
    gold.compact_article_partials(spark, path, 7)
    assert total() == 10
    gold.compact_article_partials(spark, path, 8)
    assert total() == 10


def test_stored_totals_are_corrected_once(spark, scratch):
    """Made-up totals: a later correction takes back what changed and a repeated one nothing."""
    table = merged.MergedTable(spark, scratch, "article_title string, counted_edits bigint, retracted_edits bigint", gold.merged_counts)
    wanted = lambda *rows: spark.createDataFrame(rows, "article_title string, counted_edits bigint, retracted_edits bigint")
    for rows in ([("A", 5, 0), (None, 2, 0)], [("A", 5, 3), (None, 2, 0), ("B", 1, 1)], [("A", 4, 3), ("B", 1, 1), (None, 0, 0)]):
        for _ in range(2):
            found = gold.correct_totals(table, wanted(*rows))
            assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
            runs = table.manifest()["applied"]
        assert runs == table.manifest()["applied"]


def test_compaction_frees_what_it_rolled_up(spark, scratch):
    path = f"{scratch}/top_articles"
    rows = spark.createDataFrame([("A", 1, b) for b in range(5)], "article_title string, total_edits bigint, batch_id bigint")
    lake.write_table(rows, path, ["batch_id"])
    found = gold.compact_article_partials(spark, path, 3, free_space=True)
    assert sorted((r.batch_id, r.total_edits) for r in found.collect()) == [(3, 4), (4, 1)]
    assert [f.rsplit("/", 1)[1] for f in lake.batch_folders(spark, path, 9)] == ["batch_id=4"]
