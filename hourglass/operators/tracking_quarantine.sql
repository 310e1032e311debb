-- Distinct events quarantined with the first rule they break.
WITH events AS (SELECT DISTINCT ON (create_time) * FROM tracking), judged AS (
    SELECT create_time,
           CASE
               WHEN NOT coalesce(regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'bad_key'
               WHEN created_at IS NULL THEN 'no_time'
               WHEN custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'bad_label'
               WHEN job_id IS NULL THEN 'no_job'
               WHEN publisher_id IS NULL THEN 'no_publisher'
           END AS reason
    FROM events
)
SELECT create_time, reason FROM judged WHERE reason IS NOT NULL
