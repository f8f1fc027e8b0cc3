-- ERP demographics with conformed ids, no future birth dates and standard genders.
SELECT regexp_replace(cid, '^NAS', '') AS cid,
       if(bdate <= DATE '2025-03-02', bdate, NULL) AS bdate,
       coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
                    [upper(trim(gen, ' '))], 'Unknown') AS gen
FROM erp_cust_az12
