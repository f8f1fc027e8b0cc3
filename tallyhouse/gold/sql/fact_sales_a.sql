-- Profile A's order lines with every combination of matching keys. Unmatched lines stay.
SELECT order_number, product_key, customer_key, customer_id,
       order_date, shipping_date, due_date, sales_amount, quantity, price
FROM silver_sales_a AS lines (order_number, product_number, customer_id,
                              order_date, shipping_date, due_date, sales_amount, quantity, price)
LEFT JOIN dim_products_a USING (product_number)
LEFT JOIN dim_customers_a USING (customer_id)
