-- One row per hourly key: repeated rows once, partial rows added up.
WITH rows_once AS (SELECT DISTINCT * FROM tracking_hourly)
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
       round(sum(CASE WHEN bid_set IS NOT NULL AND clicks > 0 THEN bid_set * clicks END)
             / sum(CASE WHEN bid_set IS NOT NULL AND clicks > 0 THEN clicks END), 2) AS bid_set,
       CAST(sum(spend_hour) AS DOUBLE) AS spend_hour,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversion) AS BIGINT) AS conversion,
       CAST(sum(qualified_application) AS BIGINT) AS qualified_application,
       CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application,
       max(company_id) AS company_id, max(updated_at AT TIME ZONE 'UTC') AS updated_at,
       string_agg(DISTINCT sources, ',' ORDER BY sources) AS sources
FROM rows_once GROUP BY ALL
