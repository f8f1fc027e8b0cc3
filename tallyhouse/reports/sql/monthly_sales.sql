-- Profile C's sales per order month.
SELECT month, sum(total_sales)::BIGINT AS total_sales FROM fact_sales_monthly GROUP BY ALL
