-- Messages that cannot be decoded into valid events, with the first reason that applies.
WITH raw AS (
    SELECT msg_topic, msg_partition, msg_offset,
           CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS raw
    FROM tracking_messages
), valid AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM raw
), obj AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM valid
), kinds AS (
    SELECT *,
           json_type(o, '$.job_id') AS k_job, json_type(o, '$.campaign_id') AS k_campaign,
           json_type(o, '$.group_id') AS k_group, json_type(o, '$.publisher_id') AS k_publisher,
           json_type(o, '$.bid') AS k_bid, json_type(o, '$.custom_track') AS k_label,
           json_type(o, '$.created_at') AS k_time,
           CASE WHEN json_type(o, '$.created_at') = 'VARCHAR' THEN json_extract_string(o, '$.created_at') END AS t_text
    FROM obj
), judged AS (
    SELECT msg_topic, msg_partition, msg_offset, raw,
           CASE
               WHEN raw IS NULL OR raw = '' THEN 'empty'
               WHEN o IS NULL THEN 'not_json'
               WHEN coalesce(k_job, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                 OR coalesce(k_campaign, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                 OR coalesce(k_group, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                 OR coalesce(k_publisher, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                 OR coalesce(k_bid, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                 OR coalesce(k_label, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'bad_field'
               WHEN t_text IS NULL OR NOT regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'bad_time'
           END AS reason
    FROM kinds
)
SELECT msg_topic, msg_partition, msg_offset, reason, raw FROM judged WHERE reason IS NOT NULL
