-- Distinct publisher ids of the master table.
SELECT DISTINCT id AS publisher_id FROM master_publisher WHERE id IS NOT NULL
