"""Learned views of the traffic: publisher tiers, conversion propensity,
job tiers and an hourly click forecast.

Features are computed with DataFrame aggregates; models are Spark ML
estimators, so training and scoring run on executors over the whole log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.ratios import ratio_or_null
from hourglass.operators.enrich import bounded_broadcast, job_companies, with_publisher_name
from hourglass.operators.rollup import distinct_events
from hourglass.plans.log_reports import profile_columns
from hourglass.session import new_work_dir

SEED = 7
QUALITY_TIERS = ["HIGH", "MED", "LOW"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, for the many passes of fitting and for scoring."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- publisher quality tiers ----------------------------------------------------


def publisher_features(tracking: DataFrame) -> DataFrame:
    """Per publisher: clicks, spend, cost per click and qualified leads per click."""
    events = distinct_events(tracking.where(F.col("publisher_id").isNotNull()), "publisher_id", "custom_track", "bid")
    per_pub = events.groupBy("publisher_id").agg(
        L.label_count(L.CLICK).alias("clicks"),
        L.label_count(L.QUALIFIED).alias("qualified"),
        F.coalesce(F.sum(L.click_bid()), F.lit(0)).alias("spend"),
    )
    return per_pub.where(F.col("clicks") > 0).select(
        "publisher_id",
        F.col("clicks").cast("bigint"),
        F.col("qualified").cast("bigint"),
        (F.col("spend") / F.col("clicks")).alias("cpc"),
        (F.col("qualified") / F.col("clicks")).alias("qualified_rate"),
    )


def publisher_quality_clusters(tracking: DataFrame, publishers: DataFrame, k: int = 3) -> DataFrame:
    """Cluster publishers on (cost per click, qualified-lead rate) into ``k`` tiers.

    Features are standardised, then k-means groups them.  Clusters are named
    by their mean qualified-lead rate: highest is HIGH, then MED, then LOW,
    comparable with each publisher's declared lead quality.
    """
    features = _stored(publisher_features(tracking), "publisher_features")
    assembler = VectorAssembler(inputCols=["cpc", "qualified_rate"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")
    if features.isEmpty():
        clustered = features.withColumn("cluster", F.lit(0))
    else:
        clustered = Pipeline(stages=[assembler, scaler, kmeans]).fit(features).transform(features)
    # One row per cluster: rank clusters by their mean qualified-lead rate.
    by_rate = Window.orderBy(F.col("mean_rate").desc(), F.col("cluster"))
    ranks = clustered.groupBy("cluster").agg(F.avg("qualified_rate").alias("mean_rate")).select(
        "cluster", F.row_number().over(by_rate).alias("rank")
    )
    names = F.element_at(F.array(*[F.lit(t) for t in QUALITY_TIERS]), F.least(F.col("rank"), F.lit(len(QUALITY_TIERS))))
    tiered = clustered.join(F.broadcast(ranks), "cluster").withColumn("tier", names)
    named = with_publisher_name(tiered, publishers)
    return named.select(
        "publisher_id", "publisher_name", "clicks", "qualified", "cpc", "qualified_rate",
        F.col("cluster").cast("int"), "tier", profile_columns(F.col("publisher_id"))[2].alias("declared_quality"),
    )


# --- conversion propensity -----------------------------------------------------


def interaction_features(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Tracked interactions with a known label, their context, and whether each is an application.

    Qualified and unqualified leads exist because somebody applied, so they
    count as applications too.
    """
    events = distinct_events(
        tracking.where(
            L.is_known() & F.col("created_at").isNotNull() & F.col("job_id").isNotNull() & F.col("publisher_id").isNotNull()
        ),
        "job_id", "publisher_id", "created_at", "custom_track",
    )
    with_company = events.join(bounded_broadcast(job_companies(jobs)), "job_id", "left")
    return with_company.select(
        "create_time", "job_id", "publisher_id",
        F.hour("created_at").alias("hour"),
        F.coalesce(F.col("company_id"), F.lit(-1)).alias("company_id"),
        F.when(L.is_label(L.CLICK), 0.0).otherwise(1.0).alias("label"),
    )


def _holdout(df: DataFrame, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by key hash: 1 in ``share`` rows held out."""
    bucket = F.pmod(F.xxhash64("create_time"), F.lit(share))
    return df.where(bucket != 0), df.where(bucket == 0)


def propensity_pipeline() -> Pipeline:
    hasher = FeatureHasher(
        inputCols=["job_id", "publisher_id", "hour", "company_id"],
        categoricalCols=["job_id", "publisher_id", "hour", "company_id"],
        outputCol="features",
        numFeatures=1 << 16,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=20)
    return Pipeline(stages=[hasher, lr])


def held_out_auc(model, test: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on held-out interactions."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


def held_out_propensity_auc(tracking: DataFrame, jobs: DataFrame) -> float:
    """Fit on 4/5 of the interactions (split by key hash) and score the rest."""
    train, test = _holdout(_stored(interaction_features(tracking, jobs), "interactions"))
    return held_out_auc(propensity_pipeline().fit(train), test)


def conversion_propensity(tracking: DataFrame, jobs: DataFrame):
    """Application propensity per observed job-publisher pair.

    A logistic regression over hashed one-hot publisher, job, hour of day and
    company learns P(application | context) from every interaction
    (``held_out_propensity_auc`` measures the same model on held-out data).
    Each pair's score is the mean predicted probability over its own
    interactions.  Returns the pairs and the fitted model; without interactions
    there are no pairs and no model.
    """
    data = _stored(interaction_features(tracking, jobs), "interactions")
    if data.isEmpty():
        model, scored = None, data.withColumn("p", F.lit(0.0))
    else:
        model = propensity_pipeline().fit(data)
        scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
    pairs = scored.groupBy("job_id", "publisher_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("interactions"),
        F.sum("label").cast("bigint").alias("applications"),
        F.avg("p").alias("propensity"),
    )
    return pairs, model


# --- job tiers -----------------------------------------------------------------


TIER_FEATURES = ["clicks", "applications", "qualified", "conversion_rate", "qualified_rate", "active_days"]


def job_features(tracking: DataFrame) -> DataFrame:
    events = distinct_events(
        tracking.where(F.col("job_id").isNotNull() & F.col("created_at").isNotNull()), "job_id", "created_at", "custom_track"
    )
    per_job = events.groupBy("job_id").agg(
        L.label_count(L.CLICK).cast("double").alias("clicks"),
        L.label_count(L.CONVERSION).cast("double").alias("applications"),
        L.label_count(L.QUALIFIED).cast("double").alias("qualified"),
        F.countDistinct(F.to_date("created_at")).cast("double").alias("active_days"),
    )
    return per_job.select(
        "*",
        F.coalesce(ratio_or_null(F.col("applications"), F.col("clicks")), F.lit(0.0)).alias("conversion_rate"),
        F.coalesce(ratio_or_null(F.col("qualified"), F.col("clicks")), F.lit(0.0)).alias("qualified_rate"),
    )


def job_tier_classification(tracking: DataFrame) -> DataFrame:
    """Label each job hot, ordinary or dead.

    Clear outcomes seed the labels: a job in the top fifth by clicks that
    produced qualified leads is hot; a job in the bottom fifth by clicks with
    no application is dead; jobs around the median with some applications are
    ordinary.  A decision tree learns the tiers from those jobs' funnel
    features and classifies every job.  Without clear outcomes to learn from,
    there are no rows.
    """
    feats = _stored(job_features(tracking), "job_features")
    quantiles = feats.agg(F.percentile_approx("clicks", [0.2, 0.4, 0.6, 0.8], 10_000).alias("q")).first()["q"]
    lo, mid_lo, mid_hi, hi = quantiles or [0.0] * 4
    rule = (
        F.when((F.col("clicks") >= hi) & (F.col("qualified") > 0), F.lit("hot"))
        .when((F.col("clicks") <= lo) & (F.col("applications") == 0), F.lit("dead"))
        .when(F.col("clicks").between(mid_lo, mid_hi) & (F.col("applications") > 0), F.lit("ordinary"))
    )
    labelled = feats.withColumn("rule_tier", rule)
    indexer = StringIndexer(inputCol="rule_tier", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=TIER_FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=4, seed=SEED)
    train = labelled.where(F.col("rule_tier").isNotNull())
    if train.isEmpty():
        predicted, name = train, F.col("rule_tier")
    else:
        model = Pipeline(stages=[indexer, assembler, tree]).fit(train)
        # Score every job, labelled or not: the assembler and the tree only.
        predicted = model.stages[2].transform(model.stages[1].transform(labelled))
        name = F.element_at(F.array(*[F.lit(t) for t in model.stages[0].labels]), F.col("prediction").cast("int") + 1)
    return predicted.select(
        F.col("job_id").cast("bigint"),
        *[F.col(c) for c in TIER_FEATURES],
        "rule_tier",
        name.alias("tier"),
    )


# --- hourly click forecast -----------------------------------------------------


def hourly_click_history(fact: DataFrame, tracking: DataFrame) -> DataFrame:
    """Clicks per publisher and event hour: the log where it reaches, the fact table before it."""
    events = distinct_events(
        tracking.where(L.is_label(L.CLICK) & F.col("created_at").isNotNull()), "publisher_id", "created_at"
    )
    from_log = events.groupBy("publisher_id", F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    log_start = tracking.agg(F.min("created_at")).scalar()
    hour_start = F.timestamp_add("HOUR", F.col("hours"), F.col("dates").cast("timestamp"))
    from_fact = (
        fact.where(F.col("dates").isNotNull())
        .select("publisher_id", hour_start.alias("hour_start"), "clicks")
        .where(F.col("hour_start") < F.date_trunc("hour", log_start))
        .groupBy("publisher_id", "hour_start")
        .agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"))
    )
    return from_log.unionByName(from_fact).where(F.col("publisher_id").isNotNull())


def hourly_click_forecast(fact: DataFrame, tracking: DataFrame, days: int = 7) -> DataFrame:
    """Next-day clicks per publisher and hour: the mean of the last ``days`` days at that hour.

    Every publisher with a click on those days gets 24 hours; hours without
    clicks count as zero.  A history shorter than ``days`` is averaged over the
    days it has.  The forecast day follows the last day of history.
    """
    history = _stored(hourly_click_history(fact, tracking), "click_history")
    last_day = history.agg(F.max(F.to_date("hour_start"))).scalar()
    known_days = history.agg(F.datediff(F.max("hour_start"), F.min("hour_start")) + 1).scalar()
    recent = history.where(F.to_date("hour_start") > F.date_sub(last_day, days))
    per_hour = recent.groupBy("publisher_id", F.hour("hour_start").alias("hour_of_day")).agg(
        F.sum("clicks").alias("clicks")
    )
    # At most 24 entries per publisher.
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour_of_day", "clicks"))).alias("by_hour")
    every_hour = per_hour.groupBy("publisher_id").agg(by_hour).select(
        "publisher_id", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    )
    clicks = F.coalesce(F.try_element_at("by_hour", F.col("hour_of_day")), F.lit(0))
    forecast_day = F.date_add(last_day, 1)
    return every_hour.select(
        "publisher_id",
        F.timestamp_add("HOUR", F.col("hour_of_day"), forecast_day.cast("timestamp")).alias("forecast_time"),
        F.col("hour_of_day").cast("int"),
        (clicks / F.least(F.lit(days), known_days)).alias("forecast_clicks"),
    )
