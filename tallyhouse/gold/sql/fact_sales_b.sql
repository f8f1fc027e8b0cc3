-- Profile B's matched order lines with customer, product and date keys, numbered.
WITH matched (order_number, item, buyer, order_date_key, ship_date_key, due_date_key,
              customer_key, product_key, sales_amount, quantity, price) AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           strftime(COLUMNS('^(order|ship|due)_date$'), '%Y%m%d')::INT,
           customer_key, product_key, sls_sales, sls_quantity, sls_price
    FROM silver_sales_b
    JOIN dim_customers_b ON customer_id = sls_cust_id
    JOIN dim_products_b ON product_sls_key = sls_prd_key
)
SELECT row_number() OVER (ORDER BY matched) AS sales_key, * EXCLUDE (item, buyer) FROM matched
