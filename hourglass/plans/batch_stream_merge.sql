-- One row per hourly key: from its batch rows if there are any, else from its stream rows.
WITH summed AS (
    SELECT dates, hours, coalesce(job_id, 0) AS job_id, coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
           coalesce(group_id, 0) AS group_id, sources, coalesce(sum(spend_hour), 0) AS spend_hour, coalesce(sum(clicks), 0) AS clicks,
           coalesce(sum(conversion), 0) AS conversion, coalesce(sum(qualified_application), 0) AS qualified_application,
           coalesce(sum(disqualified_application), 0) AS disqualified_application
    FROM (SELECT DISTINCT * FROM tracking_hourly WHERE dates IS NOT NULL AND sources IN ('Cassandra', 'Kafka'))
    GROUP BY ALL
), chosen AS (
    SELECT * FROM summed
    QUALIFY row_number() OVER (PARTITION BY dates, hours, job_id, publisher_id, campaign_id, group_id ORDER BY sources) = 1
)
SELECT dates, hours, job_id, publisher_id, c.campaign_id, c.group_id, CAST(spend_hour AS DOUBLE) AS spend_hour, CAST(clicks AS BIGINT) AS clicks,
       CAST(conversion AS BIGINT) AS conversion, CAST(qualified_application AS BIGINT) AS qualified_application,
       CAST(disqualified_application AS BIGINT) AS disqualified_application, j.company_id, sources
FROM chosen c LEFT JOIN job j ON j.id = c.job_id
