-- Keys stored on two or more rows.
SELECT create_time, CAST(count(*) AS BIGINT) AS copies FROM tracking GROUP BY create_time HAVING count(*) >= 2
