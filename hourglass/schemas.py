"""Declared schemas of the tables the pipeline reads and writes.

Reading with a declared schema (instead of inferring one) keeps every load
reproducible and lets Spark skip schema discovery on large inputs.
"""

from pyspark.sql import types as T

TRACKING = T.StructType(
    [
        T.StructField("create_time", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("bid", T.IntegerType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("custom_track", T.StringType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("publisher_id", T.LongType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# Fields a stream payload declares; anything else in the JSON is ignored.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("custom_track", T.StringType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("publisher_id", T.LongType()),
    ]
)

JOB = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("campaign_id", T.IntegerType()),
    ]
)

PUBLISHER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("publisher_name", T.StringType()),
    ]
)

# The hourly fact table as stored: batch loads and stream loads share it.
FACT = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("dates", T.DateType()),
        T.StructField("hours", T.IntegerType()),
        T.StructField("publisher_id", T.LongType()),
        T.StructField("campaign_id", T.IntegerType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("bid_set", T.DoubleType()),
        T.StructField("spend_hour", T.DoubleType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversion", T.LongType()),
        T.StructField("qualified_application", T.LongType()),
        T.StructField("disqualified_application", T.LongType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("sources", T.StringType()),
    ]
)

FACT_KEYS = ["dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id"]
FACT_COUNTS = ["clicks", "conversion", "qualified_application", "disqualified_application"]
FACT_ADDITIVE = ["spend_hour"] + FACT_COUNTS
