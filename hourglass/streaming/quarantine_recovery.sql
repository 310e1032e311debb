-- Bad messages that become valid events once times and numbers in known other notations are read.
WITH raw AS (
    SELECT msg_topic, msg_partition, msg_offset, CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS raw
    FROM tracking_messages
), valid AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j FROM raw
), obj AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM valid
), fields AS (
    SELECT msg_topic, msg_partition, msg_offset, o,
           coalesce(json_type(o, '$.created_at'), 'NULL') AS k_time, json_extract_string(o, '$.created_at') AS t,
           coalesce(json_type(o, '$.custom_track'), 'NULL') AS k_label, json_extract_string(o, '$.custom_track') AS label,
           [coalesce(json_type(o, '$.' || f), 'NULL') FOR f IN ['job_id', 'campaign_id', 'group_id', 'publisher_id', 'bid']] AS kinds,
           [json_extract_string(o, '$.' || f) FOR f IN ['job_id', 'campaign_id', 'group_id', 'publisher_id', 'bid']] AS texts
    FROM obj WHERE o IS NOT NULL
), typed AS (
    SELECT *,
           regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND k_time = 'VARCHAR' AS usual,
           CASE WHEN k_time = 'VARCHAR' AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  OR k_time = 'VARCHAR' AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z')
                THEN TRY_CAST(t AS TIMESTAMP)
                WHEN k_time IN ('BIGINT', 'UBIGINT') THEN make_timestamp(TRY_CAST(t AS BIGINT) * 1000) END AS ts,
           TRY_CAST(texts[1] AS BIGINT) AS job_id, TRY_CAST(texts[2] AS INTEGER) AS campaign_id, TRY_CAST(texts[3] AS INTEGER) AS group_id,
           TRY_CAST(texts[4] AS BIGINT) AS publisher_id, TRY_CAST(texts[5] AS DOUBLE) AS bid,
           len([1 FOR i IN range(1, 6) IF kinds[i] = 'VARCHAR']) > 0 AS other_numbers,
           len([1 FOR i IN range(1, 6) IF NOT (kinds[i] IN ('NULL', 'BIGINT', 'UBIGINT') OR i = 5 AND kinds[i] = 'DOUBLE'
                                               OR kinds[i] = 'VARCHAR' AND regexp_full_match(texts[i], '-?[0-9]+'))]) AS faults
    FROM fields
)
SELECT msg_topic, msg_partition, msg_offset, ts, job_id, label AS custom_track, bid, campaign_id, group_id, publisher_id
FROM typed
WHERE (other_numbers OR NOT usual) AND faults = 0 AND k_label IN ('NULL', 'VARCHAR') AND (usual OR ts IS NOT NULL)
  AND (kinds[1] <> 'VARCHAR' OR job_id IS NOT NULL) AND (kinds[2] <> 'VARCHAR' OR campaign_id IS NOT NULL)
  AND (kinds[3] <> 'VARCHAR' OR group_id IS NOT NULL) AND (kinds[4] <> 'VARCHAR' OR publisher_id IS NOT NULL)
