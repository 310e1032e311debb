-- The time inside each distinct version-1 UUID key.
WITH keys AS (SELECT DISTINCT create_time FROM tracking)
SELECT create_time,
       CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
            THEN make_timestamp((CAST(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8)) AS BIGINT)
                                 - 122192928000000000) // 10)
       END AS key_time
FROM keys
