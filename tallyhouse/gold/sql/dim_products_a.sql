-- Profile A's current product versions with their categories, numbered.
WITH products (product_id, product_number, product_name, category_id, category, subcategory,
               maintenance, product_cost, product_line, start_dt) AS (
    SELECT prd_id, sls_prd_key, prd_nm, cat_id, cat, subcat,
           maintenance, prd_cost, prd_line, prd_start_dt
    FROM silver_products_a LEFT JOIN erp_px_cat_g1v2 ON id = cat_id
    WHERE prd_end_dt IS NULL
)
SELECT row_number() OVER (ORDER BY start_dt, product_number, products) AS product_key, *
FROM products
