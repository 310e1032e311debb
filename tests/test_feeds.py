"""Change feeds, key backfill and quarantine routing."""

import json
import tempfile

from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions.time import instant
from hourglass.functions.time import utc
from hourglass.functions.timeuuid import is_timeuuid, timeuuid_to_timestamp
from hourglass.operators import quality
from hourglass.plans.change_feed import event_feed, key_feed
from hourglass.sources.fact_table import FactTable
from hourglass.sources.feeds import CursorStore
from hourglass.sources.tables import Tables, file_stream
from hourglass.streaming.loads import quarantine_stream


def test_event_feed_second_run_sends_nothing(spark, small):
    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="feed-")
    cursors = CursorStore(spark, work + "/cursor", new=True)
    cursor = event_feed(t.tracking(), work + "/topic", cursors)
    sent = spark.read.text(work + "/topic").count()
    expected = t.tracking().where(F.col("custom_track").isNotNull() & F.col("created_at").isNotNull()).select("create_time").distinct().count()
    assert sent == expected
    assert cursor == instant(t.tracking().where(F.col("custom_track").isNotNull()).agg(F.max("created_at")).first()[0])
    assert event_feed(t.tracking(), work + "/topic", CursorStore(spark, work + "/cursor")) == cursor
    assert spark.read.text(work + "/topic").count() == sent


def test_event_feed_values_round_trip(spark, small):
    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="feed-")
    event_feed(t.tracking(), work + "/topic", CursorStore(spark, work + "/cursor", new=True))
    values = [json.loads(r.value) for r in spark.read.text(work + "/topic").collect()]
    assert all(list(v) == ["created_at", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"] for v in values)
    assert all(len(v["created_at"]) == 19 for v in values)
    assert any(v["group_id"] is None for v in values) and all(isinstance(v["bid"], (int, type(None))) for v in values)


def test_key_feed_sends_late_rows_and_stores_the_newest_key(spark, small):
    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="keyfeed-")
    start = utc(2025, 6, 8)
    cursor, key = key_feed(t.tracking(), work + "/topic", CursorStore(spark, work + "/cursor", new=True), start)
    sent = [json.loads(r.value) for r in spark.read.text(work + "/topic").collect()]
    assert len({v["create_time"] for v in sent}) == len(sent)
    key_times = t.tracking().select("create_time", timeuuid_to_timestamp("create_time").alias("k")).distinct()
    assert len(sent) == key_times.where(F.col("k") > F.lit(start)).count()
    newest = key_times.agg(F.max(F.struct("k", "create_time"))).first()[0]
    assert (cursor, key) == (instant(newest["k"]), newest["create_time"])
    # Rows written late (old event time, new key) are among those sent.
    assert any(v["created_at"] <= "2025-06-08 00:00:00.000" for v in sent)


def test_backfilled_keys_are_new_valid_and_exact(spark, medium):
    t = Tables.of(spark, medium)
    out = quality.backfilled_keys(t.tracking())
    rows = out.select("create_time", "created_at", "new_key", is_timeuuid("new_key").alias("ok"),
                      timeuuid_to_timestamp("new_key").alias("back")).collect()
    assert rows and all(r.ok and r.back == r.created_at for r in rows)
    keys = [r.new_key for r in rows]
    assert len(set(keys)) == len(keys)
    existing = {r.create_time for r in t.tracking().select("create_time").distinct().collect()}
    assert not existing & set(keys)
    again = {r.create_time: r.new_key for r in quality.backfilled_keys(t.tracking()).collect()}
    assert again == {r.create_time: r.new_key for r in rows}


def test_every_message_lands_in_exactly_one_table(spark, small):
    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="dlq-")
    table = FactTable.create(spark, work + "/fact")
    quarantine_stream(file_stream(spark, t.path("tracking_messages"), schemas.MESSAGES), table,
                      work + "/bad", work + "/ckpt")
    table.refresh()
    bad = spark.read.parquet(work + "/bad").count()
    good = t.messages().count() - bad
    assert bad > 0
    assert table.read().agg(F.sum(F.col("clicks") + F.col("conversion") + F.col("qualified_application")
                                  + F.col("disqualified_application"))).first()[0] <= good


def _as_objects(values):
    return sorted(json.dumps(json.loads(v), sort_keys=True) for v in values)


def test_change_feed_values_match_sql(spark, medium):
    from hourglass import jobs
    from tests.compare import duck

    got = jobs.change_feed(spark, medium).collect()
    expected = duck(medium, """
        SELECT DISTINCT ON (create_time)
               strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at,
               job_id, custom_track, bid, campaign_id, group_id, publisher_id
        FROM tracking
        WHERE created_at AT TIME ZONE 'UTC' > TIMESTAMP '2022-01-01 00:00:00' AND custom_track IS NOT NULL
    """)
    want = [
        json.dumps({k: (None if v != v else (int(v) if isinstance(v, float) else v)) for k, v in row.items()})
        for row in expected.astype(object).to_dict("records")
    ]
    assert _as_objects(r.value for r in got) == _as_objects(want)
    newest = duck(medium, "SELECT max(created_at AT TIME ZONE 'UTC') AS m FROM tracking WHERE custom_track IS NOT NULL")
    assert {r.cursor for r in got} == {newest["m"][0].to_pydatetime()}


def test_key_feed_values_match_sql(spark, medium):
    from hourglass import jobs
    from tests.compare import duck

    got = {r.create_time: (r.key_time, r.value) for r in jobs.timeuuid_change_feed(spark, medium).collect()}
    expected = duck(medium, """
        WITH keyed AS (
            SELECT DISTINCT ON (create_time) *,
                   CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                        THEN make_timestamp((CAST(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)) AS BIGINT)
                                             - 122192928000000000) // 10) END AS key_time
            FROM tracking
        )
        SELECT create_time, key_time, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS created_at,
               bid, campaign_id, custom_track, group_id, job_id, publisher_id
        FROM keyed WHERE key_time > TIMESTAMP '2025-06-08 00:00:00'
    """)
    assert len(got) == len(expected)
    for row in expected.astype(object).to_dict("records"):
        key_time, value = got[row["create_time"]]
        assert key_time == row.pop("key_time").to_pydatetime()
        want = {k: (None if v != v or v is None else (int(v) if isinstance(v, float) else v)) for k, v in row.items()}
        assert json.loads(value) == want
