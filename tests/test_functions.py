"""Column functions: time-UUID keys, stream times, JSON payloads, stamps."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.functions.json_codec import decode_event, payload_problem_of_kinds, with_payload_kinds
from hourglass.functions.time import batch_stamp, parse_stream_time
from hourglass.functions.timeuuid import timeuuid_from_timestamp, timeuuid_to_timestamp


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_timeuuid_time(spark):
    key = "c232ab00-9414-11ec-b3c8-9f6bdeced846"
    expected = dt.datetime(2022, 2, 22, 19, 22, 22)
    assert one(spark, timeuuid_to_timestamp("v"), key) == expected
    assert one(spark, timeuuid_to_timestamp("v"), key.upper()) == expected


def test_invalid_timeuuids_are_null(spark):
    bad = [
        "c232ab00941411ecb3c89f6bdeced846",  # no dashes
        "{c232ab00-9414-11ec-b3c8-9f6bdeced846}",  # braces
        "c232ab00-9414-11ec-b3c8-9f6bdeced84",  # cut short
        "c232ab00-9414-41ec-b3c8-9f6bdeced846",  # version 4
        "not a uuid",
        None,
    ]
    for key in bad:
        assert one(spark, timeuuid_to_timestamp("v"), key) is None, key


def test_backfilled_key_round_trips(spark):
    df = spark.createDataFrame(
        [("old-1", dt.datetime(2025, 6, 3, 4, 5, 6, 789123)), ("old-2", dt.datetime(1999, 12, 31, 23, 59, 59))],
        "k string, ts timestamp",
    )
    rows = df.select("ts", timeuuid_from_timestamp("ts", "k").alias("key")).select(
        "ts", "key", timeuuid_to_timestamp("key").alias("back")
    ).collect()
    for r in rows:
        assert r.back == r.ts
        assert r.key == r.key.lower()
        assert r.key.split("-")[3][0] in "89ab"
        assert r.key.split("-")[2][0] == "1"
    assert rows[0].key != rows[1].key


def test_stream_time_is_strict(spark):
    assert one(spark, parse_stream_time("v"), "2024-01-01 10:00:00") == dt.datetime(2024, 1, 1, 10)
    for text in ["2024-01-01 10:00:00.123", "2024-01-01T10:00:00Z", "junk", " 2024-01-01 10:00:00", "2024-01-01", "1717200000000"]:
        assert one(spark, parse_stream_time("v"), text) is None, text


def test_decode_keeps_good_fields(spark):
    # Payloads made up for the test: one cut short, one with mistyped fields.
    assert one(spark, decode_event(F.col("v")), "{oops") is None or all(
        x is None for x in one(spark, decode_event(F.col("v")), "{oops")
    )
    got = one(spark, decode_event(F.col("v")), '{"job_id": "100123", "bid": 7, "custom_track": "click", "group_id": 2.5}')
    assert got.job_id is None and got.group_id is None
    assert got.bid == 7.0 and got.custom_track == "click"


def problem(spark, text):
    payloads = spark.createDataFrame([(text,)], "raw string")
    return with_payload_kinds(payloads).select(payload_problem_of_kinds()).first()[0]


def test_payload_problems(spark):
    # Broken and mistyped payloads made up for the test.
    cases = {
        "": "empty",
        "{oops": "not_json",
        "[]": "not_json",
        "null": "not_json",
        '{"created_at": "2024-01-01 10:00:00"} xyz': "not_json",
        '{"created_at": "2024-01-01 10:00:00"}, {}': "not_json",
        "{'created_at': '2024-01-01 10:00:00'}": "not_json",
        '{"created_at": "2024-01-01 10:00:00\\n"}': "bad_time",
        '{"created_at": "2024-01-01 10:00:00", "job_id": 5.0}': "bad_field",
        '{"created_at": "2024-01-01 10:00:00", "job_id": "12"}': "bad_field",
        '{"created_at": "2024-01-01 10:00:00", "bid": "n/a"}': "bad_field",
        '{"created_at": "2024-01-01 10:00:00", "custom_track": 5}': "bad_field",
        '{"created_at": "2024-01-01"}': "bad_time",
        '{"created_at": 1717200000000}': "bad_time",
        '{"job_id": 5}': "bad_time",
        '{"created_at": "2024-01-01 10:00:00", "job_id": 5, "bid": 2.5, "custom_track": null, "note": "x"}': None,
    }
    for text, reason in cases.items():
        assert problem(spark, text) == reason, text
    assert problem(spark, None) == "empty"


def test_batch_stamp_rounds_past_the_second(spark):
    for ts in [dt.datetime(2024, 3, 1, 12, 30, 16, 123000), dt.datetime(2024, 3, 1, 12, 30, 16)]:
        got = spark.createDataFrame([(ts,)], "t timestamp").agg(batch_stamp(F.max("t"))).first()[0]
        assert got == dt.datetime(2024, 3, 1, 12, 30, 17)


def test_event_json_round_trips_to_the_second(spark):
    from hourglass.functions.json_codec import encode_event
    from hourglass.streaming.decode import decode_messages

    rows = [
        (dt.datetime(2025, 6, 1, 10, 5, 7, 123000), 3, 11, "click", 2, 100001, 4),
        (dt.datetime(2025, 6, 2, 0, 0, 0), None, None, "clíck ", None, None, None),
    ]
    events = spark.createDataFrame(
        rows, "created_at timestamp, bid int, campaign_id int, custom_track string, group_id int, job_id bigint, publisher_id bigint"
    )
    messages = events.select(encode_event().cast("binary").alias("msg_value"))
    back = decode_messages(messages, keep=[]).collect()
    for (ts, bid, campaign, label, group, job, pub), r in zip(rows, back):
        assert r.ts == ts.replace(microsecond=0)
        assert (r.bid, r.campaign_id, r.custom_track, r.group_id, r.job_id, r.publisher_id) == (
            None if bid is None else float(bid), campaign, label, group, job, pub
        )


def test_timeuuid_times_stay_exact_far_from_the_epoch(spark):
    # Keys built from times far past 2027, where tick counts exceed 2^54.
    times = [dt.datetime(2030, 1, 1, 0, 0, 0, 1), dt.datetime(2199, 12, 31, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(f"k{i}", ts) for i, ts in enumerate(times)], "k string, ts timestamp")
    back = df.select(timeuuid_to_timestamp(timeuuid_from_timestamp("ts", "k")).alias("t")).collect()
    assert [r.t for r in back] == times


def test_decoding_takes_one_strict_json_object(spark):
    # Malformed payloads made up for the test.
    from hourglass.functions.json_codec import decode_event

    texts = ['{"job_id": 5}', "{'job_id': 5}", '{"job_id": 5} xyz', '{"job_id": 5},{"job_id": 6}', '{"job_id": 5, "bid": "NaN"}', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", decode_event(F.col("text")).alias("e"))
    found = {r.i: (r.job_id, r.bid) for r in rows.select("i", "e.job_id", "e.bid").collect()}
    assert found == {0: (5, None), 1: (None, None), 2: (None, None), 3: (None, None), 4: (5, None), 5: (None, None)}


def test_time_uuid_keys_end_where_they_should(spark):
    from hourglass.functions.timeuuid import TIMEUUID_PATTERN

    key = "2d1f5a00-3f3b-11f0-8000-000000000000"  # made up for the test
    rows = spark.createDataFrame([(key,), (key + "\n",)], "k string").select(F.col("k").rlike(TIMEUUID_PATTERN))
    assert [r[0] for r in rows.collect()] == [True, False]
