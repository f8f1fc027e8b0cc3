-- The null and repeated keys of the five master feeds.
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count
FROM (
    SELECT 'crm_cust_info', cst_id::VARCHAR FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', cid FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', cid FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', id FROM erp_px_cat_g1v2
) AS keys (table_name, key_value)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
