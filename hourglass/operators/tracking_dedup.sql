-- The log with each stored event once.
SELECT DISTINCT ON (create_time) create_time, created_at AT TIME ZONE 'UTC' AS created_at, bid, campaign_id,
       custom_track, group_id, job_id, publisher_id
FROM tracking
