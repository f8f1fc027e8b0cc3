-- The order lines whose measures profile A changes, before and after.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date AS sls_order_dt,
       sls_sales AS raw_sales, new_sales AS sls_sales,
       sls_quantity AS raw_quantity, new_quantity AS sls_quantity,
       sls_price AS raw_price, new_price AS sls_price
FROM repaired_lines
WHERE [raw_sales, raw_quantity, raw_price] IS DISTINCT FROM [new_sales, new_quantity, new_price]
