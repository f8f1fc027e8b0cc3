-- ERP demographics with birth dates as text and genders told by their first letter.
SELECT cid, bdate::VARCHAR AS bdate,
       coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(gen, ' '))[1]], 'Unknown') AS gen
FROM erp_cust_az12
