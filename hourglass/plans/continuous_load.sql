-- Totals per hourly key of the whole log, with the job's company.
WITH fact AS (
    WITH events AS (
    SELECT DISTINCT ON (create_time) *, created_at AT TIME ZONE 'UTC' AS ts FROM tracking
    WHERE true
), dated AS (
    SELECT * FROM events WHERE ts IS NOT NULL
), stamp AS (
    SELECT date_trunc('second', max(ts)) + INTERVAL 1 SECOND AS updated_at FROM dated
), rolled AS (
    SELECT job_id, CAST(ts AS DATE) AS dates, CAST(hour(ts) AS INTEGER) AS hours,
           publisher_id, campaign_id, group_id,
           sum(CASE WHEN custom_track = 'click' THEN bid END) AS spend,
           count(CASE WHEN custom_track = 'click' THEN bid END) AS bids,
           count(*) FILTER (WHERE custom_track = 'click') AS n_click,
           count(*) FILTER (WHERE custom_track = 'conversion') AS n_conversion,
           count(*) FILTER (WHERE custom_track = 'qualified') AS n_qualified,
           count(*) FILTER (WHERE custom_track = 'unqualified') AS n_unqualified
    FROM dated
    GROUP BY ALL
)
SELECT r.job_id, r.dates, r.hours, r.publisher_id, r.campaign_id, r.group_id,
       CASE WHEN bids > 0 THEN sign(spend) * ((200 * abs(spend) + bids) // (2 * bids)) / 100.0 END AS bid_set,
       CAST(spend AS BIGINT) AS spend_hour,
       CAST(nullif(n_click, 0) AS BIGINT) AS clicks,
       CAST(nullif(n_conversion, 0) AS BIGINT) AS conversion,
       CAST(nullif(n_qualified, 0) AS BIGINT) AS qualified_application,
       CAST(nullif(n_unqualified, 0) AS BIGINT) AS disqualified_application,
       j.company_id,
       (SELECT updated_at FROM stamp) AS updated_at,
       'Cassandra' AS sources
FROM rolled r
LEFT JOIN job j ON j.id = r.job_id
)
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
       CAST(sum(spend_hour) AS BIGINT) AS spend_hour, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversion) AS BIGINT) AS conversion, CAST(sum(qualified_application) AS BIGINT) AS qualified_application,
       CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application,
       max(company_id) AS company_id
FROM fact GROUP BY ALL
