-- The ten customers with the largest lifetime sales.
SELECT * EXCLUDE (monetary_segment) FROM customer_value_segments
ORDER BY total_sales DESC NULLS FIRST, customer_id, first_name, last_name, country
LIMIT 10
