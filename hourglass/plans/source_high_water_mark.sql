-- Newest event time in the log.
SELECT max(created_at AT TIME ZONE 'UTC') AS latest FROM tracking
