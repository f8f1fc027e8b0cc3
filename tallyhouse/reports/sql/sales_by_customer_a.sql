-- Profile A's sales per customer key.
SELECT customer_key, sum(sales_amount)::BIGINT AS total_sales FROM fact_sales_a GROUP BY ALL
