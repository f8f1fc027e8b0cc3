-- The landed product versions that reach profile B's final types.
WITH trimmed AS (
    SELECT record_id, [trim(field, ' ') FOR field IN fields] AS f
    FROM split_records WHERE feed = 'crm_prd_info' AND len(fields) = 7
)
SELECT record_id, try_cast(try_cast(f[1] AS DECIMAL(38, 0)) AS BIGINT) AS prd_id,
       f[2] AS prd_key, f[3] AS prd_nm,
       try_cast(try_cast(f[4] AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) AS prd_cost, f[5] AS prd_line,
       try_cast(f[6] AS DATE) AS prd_start_dt, try_cast(f[7] AS DATE) AS prd_end_dt
FROM trimmed
WHERE (f[1] IS NULL OR regexp_full_match(f[1], '[+-]?\d+(\.\d+)?') AND prd_id IS NOT NULL)
  AND (coalesce(f[4], '') = ''
       OR regexp_full_match(f[4], '[+-]?\d+(\.\d+)?') AND prd_cost IS NOT NULL)
  AND (coalesce(f[6], '') = ''
       OR regexp_full_match(f[6], '\d{4}-\d\d-\d\d') AND year(prd_start_dt) > 0)
  AND (coalesce(f[7], '') = ''
       OR regexp_full_match(f[7], '\d{4}-\d\d-\d\d') AND year(prd_end_dt) > 0)
