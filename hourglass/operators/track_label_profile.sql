-- Every distinct label text with its row count and whether it is tracked.
SELECT custom_track, CAST(count(*) AS BIGINT) AS rows,
       coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS known
FROM tracking GROUP BY custom_track
