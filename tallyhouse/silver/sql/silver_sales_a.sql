-- The plausible order lines, with dates and repaired measures.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       order_date AS sls_order_dt, ship_date AS sls_ship_dt, due_date AS sls_due_dt,
       new_sales AS sls_sales, new_quantity AS sls_quantity, new_price AS sls_price
FROM repaired_lines
