-- Profile A's fact with the columns of both dimensions.
SELECT * FROM fact_sales_a
LEFT JOIN (SELECT * EXCLUDE (customer_id) FROM dim_customers_a) USING (customer_key)
LEFT JOIN dim_products_a USING (product_key)
