-- The product history of all deliveries, worked out in one go.
SELECT prd_id,
       replace(prd_key[1:5], '-', '_') AS cat_id,
       prd_key[7:] AS sls_prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
                    [upper(trim(prd_line, ' '))], 'Unknown') AS prd_line,
       prd_start_dt,
       next_start - 1 AS prd_end_dt
FROM (
    SELECT *, lead(prd_start_dt) OVER history AS next_start
    FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_delta)
    WINDOW history AS (
        PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, prd_nm, prd_cost, prd_line)
)
