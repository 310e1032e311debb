"""Hand-worked cases for the hourly roll-up, its reports and the stream variant.

The twelve input rows are made up for the test: they cover repeated hours,
NULL bids, NULL group keys, an unknown label, a NULL label, a job missing from
the job table and an event without a time.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.operators import rollup
from hourglass.plans import reports

T = dt.datetime


def events_rows():
    rows = [
        (T(2024, 3, 1, 10, 5), "click", 1, 1, 1, 10, 100),
        (T(2024, 3, 1, 10, 20), "click", 2, 1, 1, 10, 100),
        (T(2024, 3, 1, 10, 30), "click", None, 1, 1, 10, 100),
        (T(2024, 3, 1, 10, 40), "conversion", 9, 1, 1, 10, 100),
        (T(2024, 3, 1, 10, 45), "qualified", 9, 1, 1, 10, 100),
        (T(2024, 3, 1, 10, 59, 59, 999000), "click", 2, 1, 1, 10, 100),
        (T(2024, 3, 1, 11, 0), "click", 30, 2, 2, 20, None),
        (T(2024, 3, 1, 11, 10), "unqualified", 30, 2, 2, 20, None),
        (T(2024, 3, 1, 11, 15), "conversion", 5, 99, 7, 30, 300),
        (T(2024, 3, 1, 12, 0), "other", 4, 1, 1, 10, 100),
        (T(2024, 3, 1, 12, 30, 16, 123000), None, 4, 2, 2, 20, None),
        (None, "click", 3, 1, 1, 10, 100),
    ]
    return [
        (f"key-{i:02d}", ts, bid, camp, label, grp, job, pub)
        for i, (ts, label, bid, job, pub, camp, grp) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def golden(spark):
    tracking = spark.createDataFrame(events_rows(), schemas.TRACKING)
    # A repeated copy of one stored row must not count twice.
    tracking = tracking.unionByName(tracking.where(F.col("create_time") == "key-00"))
    jobs = spark.createDataFrame([(1, 500, 901, 91), (2, 600, 902, 92)], schemas.JOB)
    pubs = spark.createDataFrame([(1, "alpha"), (2, "beta")], schemas.PUBLISHER)
    return tracking, jobs, pubs


def batch_fact(golden):
    tracking, jobs, _ = golden
    events = rollup.distinct_events(tracking)
    return rollup.hourly_fact(events, jobs, F.lit(T(2024, 3, 1, 12, 30, 17)))


def test_batch_fact_rows(golden):
    fact = batch_fact(golden)
    got = sorted(
        (r.hours, r.job_id, r.publisher_id, r.campaign_id, r.group_id, r.bid_set, r.spend_hour, r.clicks,
         r.conversion, r.qualified_application, r.disqualified_application, r.company_id)
        for r in fact.collect()
    )
    assert got == [
        (10, 1, 1, 10, 100, 1.67, 5, 4, 1, 1, None, 500),
        (11, 2, 2, 20, None, 30.0, 30, 1, None, None, 1, 600),
        (11, 99, 7, 30, 300, None, None, None, 1, None, None, None),
        (12, 1, 1, 10, 100, None, None, None, None, None, None, 500),
        (12, 2, 2, 20, None, None, None, None, None, None, None, 600),
    ]
    assert {r.dates for r in fact.collect()} == {dt.date(2024, 3, 1)}
    assert {r.sources for r in fact.collect()} == {"Cassandra"}
    assert fact.schema["spend_hour"].dataType.typeName() == "long"


def test_totals(golden):
    fact = batch_fact(golden)
    wide = (T(2024, 1, 1), T(2024, 12, 31))
    assert reports.kpi_total_clicks(fact, *wide).first()[0] == 5
    assert reports.kpi_total_applications(fact, *wide).first()[0] == 2
    assert reports.kpi_total_spend(fact, *wide).first()[0] == 35.0
    # A range with no load gives one row holding 0.
    empty = (T(2020, 1, 1), T(2020, 1, 2))
    assert reports.kpi_total_clicks(fact, *empty).first()[0] == 0
    assert reports.kpi_total_spend(fact, *empty).first()[0] == 0.0


def test_marketing_roi(golden):
    _, _, pubs = golden
    roi = reports.marketing_roi(batch_fact(golden), pubs)
    got = sorted((r.publisher_id, r.publisher_name, r.total_spend, r.cpc, r.cpa, r.cpql) for r in roi.collect())
    assert got == [(1, "alpha", 5.0, 1.25, 5.0, 5.0), (2, "beta", 30.0, 30.0, 0.0, 0.0), (7, None, None, 0.0, None, 0.0)]


def test_job_funnel(golden):
    funnel = reports.job_funnel(batch_fact(golden))
    got = sorted(
        (r.job_id, r.total_clicks, r.total_apps, r.total_qualified, r.conversion_rate, r.qualification_rate)
        for r in funnel.collect()
    )
    assert got == [(1, 4, 1, 1, 25.0, 100.0), (2, 1, None, None, None, 0.0), (99, None, 1, None, 0.0, None)]


def test_microbatch_zero_fills_and_keeps_undated(golden):
    tracking, _, _ = golden
    rows = rollup.microbatch_fact(rollup.distinct_events(tracking)).collect()
    assert len(rows) == 6
    undated = [r for r in rows if r.dates is None]
    assert len(undated) == 1
    u = undated[0]
    assert (u.hours, u.clicks, u.spend_hour, u.job_id, u.group_id) == (0, 1, 3.0, 1, 100)
    h11 = [r for r in rows if r.hours == 11 and r.job_id == 2][0]
    assert (h11.group_id, h11.conversion, h11.clicks, h11.spend_hour) == (0, 0, 1, 30.0)
    assert {r.sources for r in rows} == {"Kafka"}
    assert "company_id" not in rows[0].asDict()


def test_mean_rounds_half_up(spark):
    # 40 clicks whose bids total 41: the mean 1.025 rounds to 1.03.
    rows = [(f"k{i}", T(2024, 1, 1, 10), 2 if i == 0 else 1, 1, "click", 1, 1, 1) for i in range(40)]
    tracking = spark.createDataFrame(rows, schemas.TRACKING)
    jobs = spark.createDataFrame([], schemas.JOB)
    fact = rollup.hourly_fact(tracking, jobs, F.lit(T(2024, 1, 1, 10, 0, 1)))
    assert fact.first().bid_set == 1.03


def test_preview_and_row_count(golden):
    fact = batch_fact(golden)
    preview = rollup.batch_preview(fact, 2).collect()
    assert [(r.hours, r.job_id) for r in preview] == [(10, 1), (11, 2)]
    assert rollup.batch_row_count(fact) == 5
