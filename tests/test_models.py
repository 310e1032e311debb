"""Sketches and learned views, checked against brute force or held-out data."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourglass.operators import sketches
from hourglass.plans import models
from hourglass.sources.tables import Tables


# The mid-size tables and the small ones with NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


def tables(spark, scale):
    return Tables.of(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


def clicks_pdf(t):
    df = t.tracking().where(F.col("custom_track") == "click").distinct()
    return df.toPandas()


@pytest.mark.parametrize("scale", SCALES)
def test_bid_quantiles_within_rank_tolerance(spark, scale):
    t = tables(spark, scale)
    got = {r.publisher_id: r for r in sketches.bid_quantiles(t.tracking()).collect()}
    pdf = clicks_pdf(t).dropna(subset=["bid", "publisher_id"])
    for pid, g in pdf.groupby("publisher_id"):
        bids = sorted(g["bid"].astype(int))
        n = len(bids)
        r = got[pid]
        assert r.n == n
        for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            exact = math.ceil(q * n)
            positions = [i + 1 for i, b in enumerate(bids) if b == value]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_jobs_close_to_exact(spark, scale):
    t = tables(spark, scale)
    got = {(r.publisher_id, r.dates): r.distinct_jobs for r in sketches.distinct_jobs_per_publisher(t.tracking()).collect()}
    exact = (
        t.tracking().where(F.col("created_at").isNotNull() & F.col("publisher_id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("publisher_id", F.to_date("created_at").alias("dates")).agg(F.countDistinct("job_id").alias("n"))
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    errors = [abs(got[(r.publisher_id, r.dates)] - r.n) / r.n for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_top_jobs_are_the_most_clicked(spark, scale):
    t = tables(spark, scale)
    got = sketches.top_clicked_jobs(t.tracking()).collect()
    counts = clicks_pdf(t).dropna(subset=["job_id"]).groupby("job_id").size().sort_values(ascending=False)
    assert [r.est_clicks for r in got] == sorted((r.est_clicks for r in got), reverse=True)
    for r in got:
        assert counts[r.job_id] == r.est_clicks
    assert got[-1].est_clicks == counts.iloc[19]


def test_publisher_tiers_are_ordered_by_lead_rate(spark, medium):
    t = Tables.of(spark, medium)
    out = models.publisher_quality_clusters(t.tracking(), t.publishers()).toPandas()
    assert out["publisher_id"].is_unique
    assert set(out["tier"]) <= {"HIGH", "MED", "LOW"}
    # Tiers are ordered by mean qualified-lead rate.
    means = out.groupby("tier")["qualified_rate"].mean()
    present = [tier for tier in ["HIGH", "MED", "LOW"] if tier in means]
    assert list(means[present]) == sorted(means[present], reverse=True)


def test_propensity_beats_publisher_averages_on_held_out_interactions(spark, medium):
    t = Tables.of(spark, medium)
    train, test = (part.toPandas() for part in models._holdout(models.interaction_features(t.tracking(), t.job())))
    average = test["publisher_id"].map(train.groupby("publisher_id")["label"].mean()).fillna(train["label"].mean())
    rank, positive = average.rank(), test["label"] == 1
    n = positive.sum()
    baseline = (rank[positive].sum() - n * (n + 1) / 2) / (n * (len(test) - n))
    assert models.held_out_propensity_auc(t.tracking(), t.job()) > max(0.5, baseline)
    pairs, _ = models.conversion_propensity(t.tracking(), t.job())
    p = pairs.toPandas()
    assert p[["job_id", "publisher_id"]].duplicated().sum() == 0
    assert ((p["propensity"] >= 0) & (p["propensity"] <= 1)).all()


def test_job_tiers_agree_with_clear_outcomes(spark, medium):
    t = Tables.of(spark, medium)
    out = models.job_tier_classification(t.tracking()).toPandas()
    assert out["job_id"].is_unique
    assert set(out["tier"]) <= {"hot", "ordinary", "dead"}
    labelled = out.dropna(subset=["rule_tier"])
    assert (labelled["tier"] == labelled["rule_tier"]).mean() >= 0.9


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_equals_seven_day_hourly_mean(spark, scale):
    t = tables(spark, scale)
    got = models.hourly_click_forecast(t.fact(), t.tracking()).toPandas()
    history = models.hourly_click_history(t.fact(), t.tracking()).toPandas()
    history["day"] = pd.to_datetime(history["hour_start"]).dt.date
    last = history["day"].max()
    recent = history[history["day"] > last - pd.Timedelta(days=7)]
    recent = recent.assign(hour=pd.to_datetime(recent["hour_start"]).dt.hour)
    known_days = min(7, (last - history["day"].min()).days + 1)
    brute = recent.groupby(["publisher_id", "hour"])["clicks"].sum() / known_days
    assert len(got) == 24 * recent["publisher_id"].nunique()
    for r in got.itertuples():
        assert math.isclose(r.forecast_clicks, brute.get((r.publisher_id, r.hour_of_day), 0.0))
        assert pd.Timestamp(r.forecast_time).date() == last + pd.Timedelta(days=1)


def test_publisher_clusters_are_a_kmeans_fixed_point(spark, medium):
    """Brute force: every publisher is nearest to the centroid of its own cluster."""
    import numpy as np

    t = Tables.of(spark, medium)
    out = models.publisher_quality_clusters(t.tracking(), t.publishers()).toPandas()
    x = out[["cpc", "qualified_rate"]].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = out["cluster"].to_numpy()
    centroids = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for point, label in zip(z, labels):
        distances = {c: float(np.sum((point - m) ** 2)) for c, m in centroids.items()}
        assert distances[label] <= min(distances.values()) + 1e-9
