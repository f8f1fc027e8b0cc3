-- ERP locations with the raw and the conformed id, and trimmed countries.
SELECT cid AS raw_cid, regexp_replace(cid, '^ +|-| +$', '', 'g') AS cust_key_std,
       trim(cntry, ' ') AS cntry
FROM erp_loc_a101
