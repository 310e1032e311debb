-- Funnel per job and event day over the messages.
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
, per_day AS (
    SELECT job_id, CAST(ts AS DATE) AS dates,
           count(*) FILTER (WHERE custom_track = 'click') AS c,
           count(*) FILTER (WHERE custom_track = 'conversion') AS a,
           count(*) FILTER (WHERE custom_track = 'qualified') AS q
    FROM events WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT job_id, dates, CAST(c AS BIGINT) AS total_clicks, CAST(a AS BIGINT) AS total_apps, CAST(q AS BIGINT) AS total_qualified,
       CASE WHEN c > 0 THEN 100.0 * a / c ELSE 0.0 END AS conversion_rate,
       CASE WHEN a > 0 THEN 100.0 * q / a ELSE 0.0 END AS qualification_rate
FROM per_day
