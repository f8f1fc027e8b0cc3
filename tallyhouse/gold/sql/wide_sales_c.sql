-- Profile C's fact with the columns of both dimensions.
SELECT * FROM fact_sales_c
LEFT JOIN (SELECT * EXCLUDE (customer_id) FROM dim_customers_c) USING (customer_key)
LEFT JOIN dim_products_c USING (product_key)
