-- Sales for the combinations of country and gender in which both are filled.
SELECT country, gender, sum(sales_amount) AS total_sales
FROM wide_sales_b WHERE length(country) > 0 AND length(gender) > 0
GROUP BY ALL
