-- Loaded days on which the stored rows and the log's events give other totals for some key.
WITH ended AS (
    SELECT date_trunc('day', max(updated_at AT TIME ZONE 'UTC')) AS mark FROM tracking_hourly
), events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
    WHERE created_at AT TIME ZONE 'UTC' < (SELECT mark FROM ended)
), log AS (
    SELECT CAST(ts AS DATE) AS dates, hour(ts) AS hours, coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
           coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
           coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS spend, count(*) FILTER (WHERE custom_track = 'click') AS c,
           count(*) FILTER (WHERE custom_track = 'conversion') AS a, count(*) FILTER (WHERE custom_track = 'qualified') AS q,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS u
    FROM events GROUP BY ALL
), stored AS (
    SELECT dates, hours, coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id,
           coalesce(campaign_id, 0) AS campaign_id, coalesce(group_id, 0) AS group_id,
           coalesce(sum(spend_hour), 0) AS spend, coalesce(sum(clicks), 0) AS c, coalesce(sum(conversion), 0) AS a,
           coalesce(sum(qualified_application), 0) AS q, coalesce(sum(disqualified_application), 0) AS u
    FROM tracking_hourly WHERE dates IN (SELECT dates FROM log) GROUP BY ALL
), keys AS (
    SELECT dates, coalesce(s.spend, 0) AS spend_before, coalesce(l.spend, 0) AS spend_after, coalesce(s.c, 0) AS clicks_before, coalesce(l.c, 0) AS clicks_after,
           coalesce(s.spend, 0) <> coalesce(l.spend, 0) OR coalesce(s.c, 0) <> coalesce(l.c, 0) OR coalesce(s.a, 0) <> coalesce(l.a, 0)
           OR coalesce(s.q, 0) <> coalesce(l.q, 0) OR coalesce(s.u, 0) <> coalesce(l.u, 0) AS differs
    FROM stored s FULL JOIN log l USING (dates, hours, job_id, publisher_id, campaign_id, group_id)
)
SELECT dates, count(*) FILTER (WHERE differs) AS keys_differing, CAST(sum(clicks_before) AS BIGINT) AS clicks_before, CAST(sum(clicks_after) AS BIGINT) AS clicks_after,
       CAST(sum(spend_before) AS DOUBLE) AS spend_before, CAST(sum(spend_after) AS DOUBLE) AS spend_after
FROM keys GROUP BY dates HAVING count(*) FILTER (WHERE differs) > 0
