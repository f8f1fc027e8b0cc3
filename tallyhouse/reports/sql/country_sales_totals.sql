-- Profile C's sales per country of known customers.
SELECT country, total_sales FROM sales_by_country
