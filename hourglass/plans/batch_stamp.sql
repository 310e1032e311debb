-- Stamp of a batch of the whole log: newest time cut to the second plus one second.
SELECT date_trunc('second', max(created_at AT TIME ZONE 'UTC')) + INTERVAL 1 SECOND AS stamp FROM tracking
