-- Profile C's first twenty product versions.
SELECT * FROM silver_products_c ORDER BY ALL LIMIT 20
