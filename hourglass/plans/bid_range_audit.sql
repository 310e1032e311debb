-- Publishers' click bids against their declared bid range.
WITH clicks AS (
    SELECT DISTINCT ON (create_time) * FROM tracking
    WHERE custom_track = 'click' AND bid IS NOT NULL AND publisher_id IS NOT NULL
), ranged AS (
    SELECT publisher_id, bid,
           CASE publisher_id WHEN 1 THEN 1 WHEN 2 THEN 20 WHEN 4 THEN 1 WHEN 5 THEN 10 ELSE 5 END AS lo,
           CASE publisher_id WHEN 1 THEN 5 WHEN 2 THEN 50 WHEN 4 THEN 3 WHEN 5 THEN 20 ELSE 10 END AS hi
    FROM clicks
), per_pub AS (
    SELECT publisher_id, CAST(count(*) AS BIGINT) AS clicks,
           CAST(count(*) FILTER (WHERE bid < lo) AS BIGINT) AS below,
           CAST(count(*) FILTER (WHERE bid > hi) AS BIGINT) AS above,
           CAST(min(bid) AS INTEGER) AS min_bid, CAST(max(bid) AS INTEGER) AS max_bid
    FROM ranged GROUP BY ALL
)
SELECT publisher_id, clicks, below, above, (below + above) / clicks AS out_share, min_bid, max_bid FROM per_pub
