-- Profile A's ten customer keys with the largest sales.
SELECT customer_key, format('{} {}', first_name, last_name) AS customer_name,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM wide_sales_a WHERE customer_key IS NOT NULL
GROUP BY ALL
ORDER BY total_sales DESC NULLS FIRST, customer_key
LIMIT 10
