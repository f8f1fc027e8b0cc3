-- Profile A's monthly sales per category beside those of a year before.
WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month,
           sum(sales_amount)::BIGINT AS total_sales
    FROM wide_sales_a WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT months.*, earlier.total_sales AS previous_sales,
       months.total_sales / nullif(earlier.total_sales, 0) - 1 AS growth
FROM months
LEFT JOIN months AS earlier
    ON earlier.category IS NOT DISTINCT FROM months.category
   AND earlier.month + INTERVAL 1 YEAR = months.month
