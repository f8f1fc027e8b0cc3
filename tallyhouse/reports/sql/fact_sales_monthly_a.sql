-- Profile A's fact summarised by month, product and customer.
SELECT date_trunc('month', order_date)::DATE AS month, product_key, customer_key,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price
FROM fact_sales_a GROUP BY ALL
