-- ERP locations with conformed ids and a standard country name on every row.
SELECT replace(cid, '-', '') AS cid, coalesce(cntry, 'Unknown') AS cntry
FROM silver_locations_c
