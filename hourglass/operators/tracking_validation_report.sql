-- Log rows breaking each data rule.
WITH flags AS (
    SELECT t.*,
           NOT coalesce(regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS bad_key,
           job_id IS NULL OR job_id NOT IN (SELECT id FROM job) AS unknown_job,
           publisher_id IS NULL OR publisher_id NOT IN (SELECT id FROM master_publisher) AS unknown_publisher
    FROM tracking t
)
SELECT 'null_time' AS rule, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS rows FROM flags
UNION ALL SELECT 'bad_key', CAST(count(*) FILTER (WHERE bad_key) AS BIGINT) FROM flags
UNION ALL SELECT 'null_label', CAST(count(*) FILTER (WHERE custom_track IS NULL) AS BIGINT) FROM flags
UNION ALL SELECT 'unknown_label', CAST(count(*) FILTER (WHERE custom_track IS NOT NULL AND custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified')) AS BIGINT) FROM flags
UNION ALL SELECT 'null_bid', CAST(count(*) FILTER (WHERE bid IS NULL) AS BIGINT) FROM flags
UNION ALL SELECT 'negative_bid', CAST(count(*) FILTER (WHERE bid < 0) AS BIGINT) FROM flags
UNION ALL SELECT 'unknown_job', CAST(count(*) FILTER (WHERE unknown_job) AS BIGINT) FROM flags
UNION ALL SELECT 'unknown_publisher', CAST(count(*) FILTER (WHERE unknown_publisher) AS BIGINT) FROM flags
UNION ALL SELECT 'repeated_row', CAST(count(*) - count(DISTINCT create_time) AS BIGINT) FROM flags
