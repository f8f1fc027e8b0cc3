-- Every product version, with a default cost and a trimmed line code.
SELECT * REPLACE (coalesce(prd_cost, 0) AS prd_cost, trim(prd_line, ' ') AS prd_line)
FROM crm_prd_info
