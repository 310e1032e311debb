-- Fact rows with missing companies filled from the job table.
SELECT f.job_id, f.dates, f.hours, f.publisher_id, f.campaign_id, f.group_id, f.bid_set, f.spend_hour,
       f.clicks, f.conversion, f.qualified_application, f.disqualified_application,
       coalesce(f.company_id, j.company_id) AS company_id, f.updated_at AT TIME ZONE 'UTC' AS updated_at, f.sources
FROM tracking_hourly f LEFT JOIN job j ON j.id = f.job_id
