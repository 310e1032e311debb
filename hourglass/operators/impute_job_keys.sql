-- Jobs with missing group and campaign filled deterministically.
SELECT id, company_id, CAST(coalesce(group_id, 0) AS INTEGER) AS group_id,
       CAST(coalesce(campaign_id, (id % 10 + 10) % 10 + 1) AS INTEGER) AS campaign_id
FROM job
