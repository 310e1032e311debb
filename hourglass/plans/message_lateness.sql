-- Messages with a parsed event time per arrival-delay bucket.
WITH raw AS (
    SELECT msg_topic, msg_partition, msg_offset, msg_ts AT TIME ZONE 'UTC' AS msg_ts,
           CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS v
    FROM tracking_messages
), valid AS (
    SELECT *, CASE WHEN json_valid(v) THEN v END AS j FROM raw
), obj AS (
    SELECT msg_topic, msg_partition, msg_offset, msg_ts,
           CASE WHEN json_type(j) = 'OBJECT' THEN j END AS v, json_type(j) = 'OBJECT' AS is_obj
    FROM valid
), decoded AS (
    SELECT msg_topic, msg_partition, msg_offset, msg_ts,
           CASE WHEN json_type(v, '$.created_at') NOT IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN') THEN json_extract_string(v, '$.created_at') END AS created_at,
           CASE WHEN json_type(v, '$.job_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.job_id') AS BIGINT) END AS job_id,
           CASE WHEN json_type(v, '$.custom_track') NOT IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN') THEN json_extract_string(v, '$.custom_track') END AS custom_track,
           CASE WHEN json_type(v, '$.bid') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(v, '$.bid') AS DOUBLE) END AS bid,
           CASE WHEN json_type(v, '$.campaign_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.campaign_id') AS INTEGER) END AS campaign_id,
           CASE WHEN json_type(v, '$.group_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.group_id') AS INTEGER) END AS group_id,
           CASE WHEN json_type(v, '$.publisher_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.publisher_id') AS BIGINT) END AS publisher_id
    FROM obj
), events AS (
    SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM decoded
)
, delays AS (
    SELECT (epoch_us(msg_ts) - epoch_us(ts)) / 1000000.0 AS d FROM events WHERE ts IS NOT NULL
), bucketed AS (
    SELECT CASE WHEN d < 0 THEN 'early' WHEN d < 60 THEN '0-1m' WHEN d < 600 THEN '1-10m'
                WHEN d < 3600 THEN '10-60m' WHEN d < 21600 THEN '1-6h' ELSE '6h+' END AS bucket FROM delays
), names AS (
    SELECT * FROM (VALUES ('early', 0), ('0-1m', 1), ('1-10m', 2), ('10-60m', 3), ('1-6h', 4), ('6h+', 5)) AS t(bucket, pos)
), counted AS (
    SELECT n.bucket, n.pos, CAST(count(b.bucket) AS BIGINT) AS messages FROM names n LEFT JOIN bucketed b ON b.bucket = n.bucket GROUP BY ALL
)
SELECT bucket, messages, CASE WHEN sum(messages) OVER () > 0 THEN messages / sum(messages) OVER () ELSE 0.0 END AS share
FROM counted ORDER BY pos
