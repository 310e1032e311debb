-- Stream roll-ups of first deliveries only, added up per hourly key.
WITH ordered AS (
    SELECT msg_topic, msg_partition, msg_offset, msg_ts, msg_value,
           lag(msg_ts) OVER (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset) AS prev_ts
    FROM tracking_messages
), firsts AS (
    SELECT * FROM ordered
    WHERE msg_value IS NULL OR octet_length(msg_value) = 0 OR prev_ts IS NULL
       OR epoch_us(msg_ts) - epoch_us(prev_ts) > 86400000000
), raw AS (
    SELECT msg_topic, msg_partition, msg_offset, msg_ts AT TIME ZONE 'UTC' AS msg_ts,
           CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS v
    FROM firsts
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
, rolled AS (
    SELECT CAST(ts AS DATE) AS dates, coalesce(CAST(hour(ts) AS INTEGER), 0) AS hours,
           coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
           coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
           coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS spend_hour,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application
    FROM events
    GROUP BY CAST(ts AS DATE), hour(ts), job_id, publisher_id, campaign_id, group_id
)
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
       CAST(sum(spend_hour) AS DOUBLE) AS spend_hour, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversion) AS BIGINT) AS conversion, CAST(sum(qualified_application) AS BIGINT) AS qualified_application,
       CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application
FROM rolled GROUP BY ALL
