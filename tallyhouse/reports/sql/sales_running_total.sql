-- Dated sales per month, and their sum up to that month.
WITH months AS (SELECT * FROM sales_rollup WHERE month IS NOT NULL)
SELECT year, month, total_sales AS monthly_sales,
       (SELECT sum(total_sales) FROM months AS earlier
        WHERE (earlier.year, earlier.month) <= (months.year, months.month)) AS running_total
FROM months
