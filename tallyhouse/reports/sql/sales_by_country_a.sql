-- Profile A's sales, units and mean price per country of known customers.
SELECT country, sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price
FROM wide_sales_a WHERE customer_key IS NOT NULL
GROUP BY ALL
