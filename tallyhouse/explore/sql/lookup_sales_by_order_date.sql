-- Keys and amount of the raw order lines of one day.
SELECT * EXCLUDE (sls_ship_dt, sls_due_dt, sls_quantity, sls_price)
FROM crm_sales_details WHERE sls_order_dt = 20230101
