-- Profile C's first twenty order lines.
SELECT * FROM silver_sales_c ORDER BY ALL LIMIT 20
