-- Profile C's order lines with every combination of matching keys. Unmatched lines stay.
SELECT order_number, product_key, customer_key, customer_id,
       order_date, shipping_date, due_date, sales_amount, quantity, price
FROM silver_sales_c AS lines (order_number, product_number, customer_id,
                              order_date, shipping_date, due_date, sales_amount, quantity, price)
LEFT JOIN dim_products_c USING (product_number)
LEFT JOIN dim_customers_c USING (customer_id)
