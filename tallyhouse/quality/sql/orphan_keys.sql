-- The keys that find no partner in profile A.
SELECT link, key_value, count(*) AS row_count
FROM (
    SELECT 'sales_customer', sls_cust_id::VARCHAR
    FROM silver_sales_a ANTI JOIN dim_customers_a ON customer_id = sls_cust_id
    UNION ALL
    SELECT 'sales_product', sls_prd_key
    FROM silver_sales_a ANTI JOIN dim_products_a ON product_number = sls_prd_key
    UNION ALL
    SELECT 'product_category', cat_id
    FROM silver_products_a ANTI JOIN erp_px_cat_g1v2 ON id = cat_id
    UNION ALL
    SELECT 'customer_demographics', cst_key
    FROM silver_customers_a ANTI JOIN silver_demographics_a ON cid = cst_key
    UNION ALL
    SELECT 'customer_location', cst_key
    FROM silver_customers_a ANTI JOIN silver_locations_a ON cid = cst_key
) AS orphans (link, key_value)
GROUP BY ALL
