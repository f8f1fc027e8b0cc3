-- Profile A's sales to known customers by month and country.
SELECT date_trunc('month', order_date)::DATE AS month, country,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price
FROM wide_sales_a WHERE customer_key IS NOT NULL
GROUP BY ALL
