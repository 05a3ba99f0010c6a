"""Learned models over change events: a bot classifier and a traffic forecast, both
trained with Spark MLlib on features Spark aggregates from the topic."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import traffic

CHANGE_TYPES = ["edit", "new", "log", "categorize", "external"]
NAMESPACES = [0, 1, 2, 3, 4, 6, 10, 14, 118]


def editor_features(events: DataFrame) -> DataFrame:
    """Per editor: behaviour features from every field but the bot flag, the name
    and the record key."""
    size = F.abs(F.col("size_change"))
    comment_len = F.length(F.coalesce(F.col("edit_summary"), F.lit("")))
    n = F.count(F.lit(1))
    aggs = [
        F.log1p(n.cast("double")).alias("f_log_events"),
        F.avg(F.col("is_minor_edit").cast("double")).alias("f_minor"),
        F.avg(F.col("is_patrolled").isNotNull().cast("double")).alias("f_patrol_flag"),
        F.avg(F.col("is_patrolled").cast("double")).alias("f_patrolled"),
        F.avg(F.log1p(size.cast("double"))).alias("f_log_size"),
        F.avg(comment_len.cast("double")).alias("f_comment_len"),
        F.avg((comment_len == 0).cast("double")).alias("f_no_comment"),
        F.log1p(F.count_distinct("server_name").cast("double")).alias("f_hosts"),
        (F.count_distinct("article_title") / n).alias("f_title_ratio"),
        F.avg(F.col("revision_after").isNotNull().cast("double")).alias("f_has_revision"),
        F.log1p(((F.max("event_timestamp") - F.min("event_timestamp")).cast("double") / n)).alias("f_log_gap"),
    ]
    aggs += [F.avg((F.col("change_type") == t).cast("double")).alias(f"f_type_{t}") for t in CHANGE_TYPES]
    aggs += [F.avg((F.col("namespace_id") == ns).cast("double")).alias(f"f_ns_{ns}") for ns in NAMESPACES]
    aggs += [F.count_if(F.col("bot") == F.lit(True)).alias("_bot_true"),
             F.count_if(F.col("bot") == F.lit(False)).alias("_bot_false")]
    feats = events.groupBy("editor_name").agg(*aggs)
    return feats.fillna(0.0)


def editor_labels(events: DataFrame) -> DataFrame:
    """Editors with at least one boolean bot flag; bot when most such flags are true
    (ties count as bot)."""
    flagged = events.where(F.col("bot").isNotNull())
    out = flagged.groupBy("editor_name").agg(F.count_if(F.col("bot")).alias("_t"),
                                             F.count_if(~F.col("bot")).alias("_f"))
    return out.select("editor_name", (F.col("_t") >= F.col("_f")).cast("double").alias("label"))


def held_out(name, share_percent: int = 30, seed: int = 17):
    """Deterministic hold-out by a hash of the name, blind to features and labels."""
    return F.pmod(F.xxhash64(F.lit(seed), name), F.lit(100)) < share_percent


def bot_classifier(events: DataFrame, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted tree classifier on editors outside the hold-out and
    score every labelled editor."""
    named = events.where(F.col("editor_name").isNotNull())
    # Labels come from the same aggregation as the features: one pass over events.
    feats = editor_features(named).where(F.col("_bot_true") + F.col("_bot_false") > 0)
    data = (feats.withColumn("label", (F.col("_bot_true") >= F.col("_bot_false")).cast("double"))
            .drop("_bot_true", "_bot_false")
            .withColumn("held_out", held_out(F.col("editor_name"))).checkpoint())
    feature_cols = [c for c in data.columns if c.startswith("f_")]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4,
                        stepSize=0.1, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select("editor_name", vector_to_array("probability")[1].cast("double").alias("bot_probability"),
                         "held_out")


def traffic_forecast(spark: SparkSession, silver: DataFrame, horizon: int = 60) -> DataFrame:
    """Forecast changes per minute for the next ``horizon`` minutes: a linear model
    of trend and hourly cycle fitted on the whole
    gap-filled minute series, with a 95% band from the residual spread."""
    counts = traffic.minute_counts(silver, "edits")
    series = traffic.filled_minutes(spark, counts, "edits")
    last = series.agg(F.max(F.unix_seconds("minute"))).scalar()
    recent = series.withColumn("_t", ((F.unix_seconds("minute") - last) / 60).cast("double"))

    def features(df):
        phase = F.col("_t") * F.lit(2 * 3.141592653589793 / 60.0)
        return df.withColumn("_s", F.sin(phase)).withColumn("_c", F.cos(phase))

    assembler = VectorAssembler(inputCols=["_t", "_s", "_c"], outputCol="features")
    train = assembler.transform(features(recent)).select("features", F.col("edits").cast("double").alias("label"))
    model = LinearRegression(regParam=0.1, elasticNetParam=0.0).fit(train)
    spread = model.summary.rootMeanSquaredError
    future = (spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
              .withColumn("_t", F.col("horizon").cast("double")))
    scored = model.transform(assembler.transform(features(future)))
    point = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select(
        F.timestamp_seconds(F.lit(last) + F.col("horizon") * 60).alias("minute"), "horizon",
        point.alias("forecast_edits"),
        F.greatest(F.col("prediction") - F.lit(1.96 * spread), F.lit(0.0)).alias("lower_edits"),
        (F.col("prediction") + F.lit(1.96 * spread)).alias("upper_edits"))
