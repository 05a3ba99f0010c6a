"""Pages that editors may want to work on next, learned from who changed which pages.

A factorisation of the editor-page counts gives every editor and page a weight for each of
a few tastes.  Scoring every editor against every page would grow with the square of the
data.  Instead each page is listed under its strongest taste, and an editor is scored
against the leading pages of their own strongest tastes.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import ordered, serving

PAGE = ["server_name", "article_title"]
#: Tastes that are learned, and how many of them, the strongest, an editor is served from.
TASTES, OWN_TASTES = 12, 4
#: Pages listed for a taste.  All lists together hold TASTES times as many pages, whatever the
#: size of the data, so every task can have them.
LISTED = 250


def page_suggestions(edits: DataFrame, k: int = 10, seed: int = 11) -> DataFrame:
    """editor_name, rank, server_name, article_title and score of the ``k`` pages that suit each
    editor best and that they have not changed yet.

    Rows without an editor, host or title are left out.  An editor who changed nearly all
    listed pages of their tastes gets fewer than ``k``."""
    named = edits.dropna(subset=["editor_name", *PAGE])
    counts = named.groupBy("editor_name", *PAGE).agg(F.count(F.lit(1)).alias("edits")).checkpoint()
    # The factorisation takes whole numbers for names.
    editors = ordered.positions(counts.select("editor_name").distinct(), [F.col("editor_name")], "editor")
    pages = ordered.positions(counts.select(*PAGE).distinct(), [F.col(c) for c in PAGE], "page").checkpoint()
    changed = counts.join(editors, "editor_name").join(pages, PAGE).select(
        "editor_name", F.col("editor").cast("int"), F.col("page").cast("int"), F.log1p("edits").cast("float").alias("weight")).checkpoint()
    if changed.isEmpty():
        return edits.sparkSession.createDataFrame([], f"editor_name string, rank int, {PAGE[0]} string, {PAGE[1]} string, score double")
    model = ALS(rank=TASTES, maxIter=10, regParam=0.05, alpha=20.0, implicitPrefs=True, nonnegative=True, seed=seed,
                userCol="editor", itemCol="page", ratingCol="weight").fit(changed)

    listed = _leading_pages(model.itemFactors).join(pages, "page").checkpoint()
    known = (changed.join(F.broadcast(listed.select("page")), "page").groupBy("editor")
             .agg(F.collect_set("page").alias("known")))
    lists = listed.groupBy("taste").agg(F.collect_list(F.struct("page", *PAGE, "features")).alias("pages"))
    tastes = F.slice(F.sort_array(F.transform("features", lambda weight, i: F.struct(weight.alias("weight"), i.alias("taste"))), False), 1, OWN_TASTES)
    served = (model.userFactors.withColumnRenamed("id", "editor").join(known, "editor", "left")
              .select("editor", "features", F.coalesce("known", F.array().cast("array<int>")).alias("known"), F.explode(tastes).alias("own"))
              .withColumn("taste", F.col("own.taste")).join(F.broadcast(lists), "taste"))

    def scored(page):
        products = F.zip_with("features", page["features"], lambda a, b: (a * b).cast("double"))
        # Best first when sorted upwards, ties by name.
        return F.struct((-F.aggregate(products, F.lit(0.0), lambda total, x: total + x)).alias("cost"), *(page[c].alias(c) for c in PAGE))

    new = F.filter("pages", lambda page: ~F.array_contains("known", page["page"]))
    best = served.select("editor", F.slice(F.array_sort(F.transform(new, scored)), 1, k).alias("best"))
    best = best.groupBy("editor").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return (best.select("editor", F.posexplode("best").alias("place", "page")).join(editors, "editor")
            .select("editor_name", (F.col("place") + 1).alias("rank"), *(F.col("page")[c].alias(c) for c in PAGE), (-F.col("page.cost")).alias("score")))


def _leading_pages(factors: DataFrame) -> DataFrame:
    """page, features and taste of the pages with most weight among those that a taste is the strongest of."""
    strongest = F.array_max("features")
    pages = factors.select(F.col("id").alias("page"), "features", strongest.alias("weight"),
                           (F.array_position("features", strongest) - 1).cast("int").alias("taste"))
    return serving.ranked_within(pages, ["taste"], [F.col("weight").desc(), F.col("page")], LISTED, salt=32, salt_cols=["page"]).drop("rank", "weight")
