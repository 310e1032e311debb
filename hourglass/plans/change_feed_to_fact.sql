-- The change feed's events rolled up as stream micro-batches, added up per hourly key.
WITH events AS (
    SELECT DISTINCT ON (create_time) *, date_trunc('second', created_at AT TIME ZONE 'UTC') AS ts FROM tracking
    WHERE created_at AT TIME ZONE 'UTC' > TIMESTAMP '2022-01-01 00:00:00' AND custom_track IS NOT NULL
), rolled AS (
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
