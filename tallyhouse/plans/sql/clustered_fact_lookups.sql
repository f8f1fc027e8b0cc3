-- The rows of profile B's fact that three lookups by key find.
WITH hits AS (
    SELECT 'customer' AS lookup, * FROM fact_sales_b WHERE customer_key = 1
    UNION ALL SELECT 'product', * FROM fact_sales_b WHERE product_key = 1
    UNION ALL SELECT 'order_date', * FROM fact_sales_b WHERE order_date_key = 20230101
)
SELECT lookup, sales_key, order_number, order_date_key, customer_key, product_key, sales_amount
FROM hits
