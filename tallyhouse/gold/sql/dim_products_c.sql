-- Profile C's product versions that have a key, numbered in the order of all columns.
WITH products (product_id, product_number, product_name, product_cost, product_line) AS (
    SELECT * EXCLUDE (prd_start_dt, prd_end_dt) FROM silver_products_c WHERE prd_key IS NOT NULL
)
SELECT row_number() OVER (ORDER BY products) AS product_key, * FROM products
