-- Messages that are not redelivered copies of a payload seen in the previous 24 hours.
WITH ordered AS (
    SELECT msg_topic, msg_partition, msg_offset, msg_ts, msg_value,
           lag(msg_ts) OVER (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset) AS prev_ts
    FROM tracking_messages
), firsts AS (
    SELECT * FROM ordered
    WHERE msg_value IS NULL OR octet_length(msg_value) = 0 OR prev_ts IS NULL
       OR epoch_us(msg_ts) - epoch_us(prev_ts) > 86400000000
)
SELECT msg_topic, msg_partition, msg_offset FROM firsts
