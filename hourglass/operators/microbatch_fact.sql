-- The whole log rolled up as one stream micro-batch (wall-clock stamp left out).
WITH events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
), rolled AS (
    SELECT CAST(ts AS DATE) AS dates, coalesce(CAST(hour(ts) AS INTEGER), 0) AS hours,
           coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
           coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
           sum(bid) FILTER (WHERE custom_track = 'click') AS spend,
           count(bid) FILTER (WHERE custom_track = 'click') AS bids,
           count(*) FILTER (WHERE custom_track = 'click') AS clicks,
           count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
           count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application
    FROM events
    GROUP BY CAST(ts AS DATE), hour(ts), job_id, publisher_id, campaign_id, group_id
)
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
       coalesce(CASE WHEN bids > 0 THEN sign(spend) * ((200 * abs(spend) + bids) // (2 * bids)) / 100.0 END, 0.0) AS bid_set,
       CAST(coalesce(spend, 0) AS DOUBLE) AS spend_hour,
       CAST(clicks AS BIGINT) AS clicks, CAST(conversion AS BIGINT) AS conversion,
       CAST(qualified_application AS BIGINT) AS qualified_application,
       CAST(disqualified_application AS BIGINT) AS disqualified_application,
       'Kafka' AS sources
FROM rolled
