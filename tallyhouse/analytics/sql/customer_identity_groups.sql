-- The smallest id that each customer id reaches through shared customer numbers.
WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(trim(cst_key, ' '), '') AS number
    FROM crm_cust_info WHERE cst_id IS NOT NULL
),
reached (cst_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT reached.cst_id, there.cst_id
    FROM reached
    JOIN numbers AS here ON here.cst_id = reached.other
    JOIN numbers AS there ON there.number = here.number
)
SELECT cst_id, min(other) AS master_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY cst_id
