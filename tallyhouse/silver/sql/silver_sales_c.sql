-- Every order line, with dates and unsigned, zero-filled measures.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       order_date AS sls_order_dt, ship_date AS sls_ship_dt, due_date AS sls_due_dt,
       coalesce(abs(COLUMNS('sls_(sales|quantity)')), 0), abs(sls_price) AS sls_price
FROM dated_raw_sales
