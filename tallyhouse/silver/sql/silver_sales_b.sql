-- Every order line, with trimmed keys, dates and decimal money.
SELECT trim(COLUMNS('sls_(ord_num|prd_key)'), ' '), sls_cust_id, order_date, ship_date, due_date,
       sls_sales::DECIMAL(12, 2) AS sls_sales, sls_quantity, sls_price::DECIMAL(12, 2) AS sls_price
FROM dated_raw_sales
