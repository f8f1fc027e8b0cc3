-- Profile C's first twenty customer records.
SELECT * FROM silver_customers_c ORDER BY ALL LIMIT 20
