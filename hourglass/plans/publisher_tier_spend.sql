-- Spend and cost per qualified lead per publisher quality and traffic tier.
WITH events AS (
    SELECT DISTINCT ON (create_time) * FROM tracking WHERE publisher_id IS NOT NULL
), tiered AS (
    SELECT *,
           CASE publisher_id WHEN 1 THEN 'LOW' WHEN 2 THEN 'HIGH' WHEN 4 THEN 'LOW' WHEN 5 THEN 'MED' ELSE 'MED' END AS quality,
           CASE publisher_id WHEN 1 THEN 'HIGH' WHEN 2 THEN 'LOW' WHEN 4 THEN 'HIGH' WHEN 5 THEN 'MED' ELSE 'MED' END AS traffic
    FROM events
), per_tier AS (
    SELECT quality, traffic,
           CAST(count(DISTINCT publisher_id) AS BIGINT) AS publishers,
           CAST(count(*) FILTER (WHERE custom_track = 'click') AS BIGINT) AS clicks,
           CAST(count(*) FILTER (WHERE custom_track = 'conversion') AS BIGINT) AS applications,
           CAST(count(*) FILTER (WHERE custom_track = 'qualified') AS BIGINT) AS qualified,
           CAST(coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS spend
    FROM tiered GROUP BY ALL
)
SELECT *, CASE WHEN qualified <> 0 THEN spend / qualified END AS cpql FROM per_tier
