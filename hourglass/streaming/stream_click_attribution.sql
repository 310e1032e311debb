-- Each application with the clicks of its job and publisher in the 24 hours up to it.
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
), timely AS (
    SELECT * FROM events
    WHERE ts IS NOT NULL AND job_id IS NOT NULL AND publisher_id IS NOT NULL AND epoch_us(msg_ts) - epoch_us(ts) <= 3600000000
), applications AS (
    SELECT * FROM timely WHERE custom_track IN ('conversion', 'qualified', 'unqualified')
), clicks AS (
    SELECT * FROM timely WHERE custom_track = 'click'
)
SELECT a.msg_topic, a.msg_partition, a.msg_offset, a.job_id, a.publisher_id, a.custom_track, a.ts,
       count(c.ts) AS clicks, max(c.ts) AS click_ts,
       max_by(struct_pack(bid := c.bid), (c.ts, c.msg_ts, c.msg_partition, c.msg_offset)).bid AS click_bid
FROM applications a
LEFT JOIN clicks c ON c.job_id = a.job_id AND c.publisher_id = a.publisher_id AND c.ts <= a.ts AND c.ts >= a.ts - INTERVAL 24 HOURS
GROUP BY ALL
