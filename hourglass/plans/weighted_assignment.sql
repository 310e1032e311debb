-- Each job's publisher by an MD5 draw over traffic-weighted ranges.
WITH weighted AS (
    SELECT DISTINCT id AS publisher_id,
           CASE id WHEN 1 THEN 10 WHEN 2 THEN 2 WHEN 4 THEN 10 ELSE 5 END AS w
    FROM master_publisher WHERE id IS NOT NULL
), ranges AS (
    SELECT publisher_id, sum(w) OVER (ORDER BY publisher_id) - w AS lo, sum(w) OVER (ORDER BY publisher_id) AS hi,
           sum(w) OVER () AS total
    FROM weighted
), draws AS (
    SELECT j.id AS job_id,
           CAST(('0x' || substr(md5(CAST(j.id AS VARCHAR)), 1, 8)) AS BIGINT) % (SELECT max(total) FROM ranges) AS h
    FROM job j
)
SELECT d.job_id, r.publisher_id FROM draws d JOIN ranges r ON d.h >= r.lo AND d.h < r.hi
