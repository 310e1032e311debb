-- Rows of the fact table breaking each rule.
WITH per_row AS (SELECT *, count(*) AS n FROM tracking_hourly GROUP BY ALL)
SELECT 'repeated_row' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS rows FROM per_row
UNION ALL SELECT 'null_dates', CAST(coalesce(sum(n) FILTER (WHERE dates IS NULL), 0) AS BIGINT) FROM per_row
UNION ALL SELECT 'all_measures_null', CAST(coalesce(sum(n) FILTER (WHERE bid_set IS NULL AND spend_hour IS NULL AND clicks IS NULL
    AND conversion IS NULL AND qualified_application IS NULL AND disqualified_application IS NULL), 0) AS BIGINT) FROM per_row
UNION ALL SELECT 'null_company', CAST(coalesce(sum(n) FILTER (WHERE company_id IS NULL), 0) AS BIGINT) FROM per_row
UNION ALL SELECT 'unknown_source', CAST(coalesce(sum(n) FILTER (WHERE NOT coalesce(sources IN ('Cassandra', 'Kafka'), false)), 0) AS BIGINT) FROM per_row
UNION ALL SELECT 'null_key', CAST(coalesce(sum(n) FILTER (WHERE job_id IS NULL OR publisher_id IS NULL OR campaign_id IS NULL OR group_id IS NULL), 0) AS BIGINT) FROM per_row
