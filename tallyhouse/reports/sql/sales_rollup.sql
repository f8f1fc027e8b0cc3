-- Dated sales per month, per year and overall.
WITH dated AS (SELECT * FROM wide_sales_b WHERE order_date IS NOT NULL)
SELECT year, month, sum(sales_amount) AS total_sales FROM dated
GROUP BY GROUPING SETS ((year, month), (year), ())
HAVING count(*) > 0
