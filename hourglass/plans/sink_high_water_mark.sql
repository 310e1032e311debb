-- Latest load stamp of the fact table, or the default mark when it is empty.
SELECT coalesce(max(updated_at AT TIME ZONE 'UTC'), TIMESTAMP '2022-07-26 15:58:36') AS mark FROM tracking_hourly
