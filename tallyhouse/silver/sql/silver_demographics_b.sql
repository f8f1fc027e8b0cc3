-- ERP demographics with the raw and the conformed id, and blank genders labelled.
SELECT cid AS raw_cid, regexp_replace(cid, '^NAS|-', '', 'g') AS cust_key_std, bdate,
       if(trim(gen, ' ') <> '', gen, 'Unknown') AS gen
FROM erp_cust_az12
