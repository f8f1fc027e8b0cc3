-- Sales by country and gender with all subtotals.
SELECT grouping(country, gender)::INT AS grouping_id, country, gender,
       sum(sales_amount) AS total_sales
FROM wide_sales_b
GROUP BY CUBE (country, gender)
HAVING count(*) > 0
