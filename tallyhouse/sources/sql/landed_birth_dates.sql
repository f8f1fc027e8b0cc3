-- Landed ERP demographics with placeholder birth dates cleared.
SELECT record_id, fields[1] AS cid,
       if(regexp_full_match(fields[2], ' *|0000-00-00'), NULL, fields[2]) AS bdate, fields[3] AS gen
FROM split_records WHERE feed = 'erp_cust_az12' AND len(fields) = 3
