-- All of profile B's product versions with their categories, numbered in the order of all columns.
WITH products (product_id, product_code, product_sls_key, product_name, product_cost, product_line,
               start_date, end_date, category, subcategory, maintenance_flag) AS (
    SELECT prd_id, prd_key, prd_sls_key, prd_nm, prd_cost, prd_line,
           prd_start_dt, prd_end_dt, cat, subcat, maintenance
    FROM silver_products_b LEFT JOIN silver_categories_b ON id = category_id
)
SELECT row_number() OVER (ORDER BY products) AS product_key, * FROM products
