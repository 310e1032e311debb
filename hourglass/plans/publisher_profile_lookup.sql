-- Every known publisher id with its name and declared profile.
WITH ids AS (
    SELECT publisher_id FROM tracking WHERE publisher_id IS NOT NULL
    UNION
    SELECT id FROM master_publisher WHERE id IS NOT NULL
), profiled AS (
    SELECT i.publisher_id, p.publisher_name,
           CAST(CASE i.publisher_id WHEN 1 THEN 1 WHEN 2 THEN 20 WHEN 4 THEN 1 WHEN 5 THEN 10 ELSE 5 END AS INTEGER) AS bid_low,
           CAST(CASE i.publisher_id WHEN 1 THEN 5 WHEN 2 THEN 50 WHEN 4 THEN 3 WHEN 5 THEN 20 ELSE 10 END AS INTEGER) AS bid_high,
           CASE i.publisher_id WHEN 1 THEN 'LOW' WHEN 2 THEN 'HIGH' WHEN 4 THEN 'LOW' WHEN 5 THEN 'MED' ELSE 'MED' END AS quality,
           CASE i.publisher_id WHEN 1 THEN 'HIGH' WHEN 2 THEN 'LOW' WHEN 4 THEN 'HIGH' WHEN 5 THEN 'MED' ELSE 'MED' END AS traffic
    FROM ids i LEFT JOIN master_publisher p ON p.id = i.publisher_id
)
SELECT *, CAST(CASE traffic WHEN 'HIGH' THEN 10 WHEN 'MED' THEN 5 ELSE 2 END AS INTEGER) AS weight FROM profiled
