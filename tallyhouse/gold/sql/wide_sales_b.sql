-- Profile B's fact with the columns of both dimensions, its dates, and the order's year and month.
SELECT *,
       strptime(COLUMNS('(.*_date)_key')::VARCHAR, '%Y%m%d')::DATE AS '\1',
       order_date_key // 10000 AS year,
       order_date_key // 100 % 100 AS month
FROM fact_sales_b
JOIN dim_customers_b USING (customer_key)
JOIN dim_products_b USING (product_key)
