-- Every product version, trimmed, with its untrimmed key split at hyphens.
SELECT * EXCLUDE (pieces) REPLACE (
           trim(prd_key, ' ') AS prd_key, trim(prd_nm, ' ') AS prd_nm,
           prd_cost::DECIMAL(12, 2) AS prd_cost, trim(prd_line, ' ') AS prd_line),
       array_to_string(pieces[1:2], '_') AS category_id,
       array_to_string(pieces[3:5], '-') AS prd_sls_key
FROM (
    SELECT *, list_resize(string_split(coalesce(prd_key, ''), '-'), 5, '') AS pieces
    FROM crm_prd_info
)
