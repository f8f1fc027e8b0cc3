-- Order lines and sales from raw to fact, with each profile's fact really multiplied out.
WITH stages (profile, stage, amount) AS (
    SELECT unnest(['a', 'b', 'c']), 'raw', sls_sales FROM crm_sales_details
    UNION ALL SELECT unnest(['a', 'b', 'c']), 'none', NULL
    UNION ALL SELECT 'a', 'silver', sls_sales FROM silver_sales_a
    UNION ALL SELECT 'b', 'silver', sls_sales FROM silver_sales_b
    UNION ALL SELECT 'c', 'silver', sls_sales FROM silver_sales_c
    UNION ALL SELECT 'a', 'fact', sales_amount FROM fact_sales_a
    UNION ALL SELECT 'b', 'fact', sales_amount FROM fact_sales_b
    UNION ALL SELECT 'c', 'fact', sales_amount FROM fact_sales_c
    UNION ALL
    SELECT 'b', 'lost', sls_sales FROM silver_sales_b
    WHERE NOT EXISTS (FROM dim_customers_b WHERE customer_id = sls_cust_id)
       OR NOT EXISTS (FROM dim_products_b WHERE product_sls_key = sls_prd_key)
)
SELECT profile,
       count(*) FILTER (stage = 'raw') AS raw_lines,
       count(*) FILTER (stage = 'silver') AS silver_lines,
       count(*) FILTER (stage = 'lost') AS lost_lines,
       count(*) FILTER (stage = 'fact') - (silver_lines - lost_lines) AS extra_rows,
       count(*) FILTER (stage = 'fact') AS fact_rows,
       coalesce(sum(amount) FILTER (stage = 'raw'), 0) AS raw_total,
       coalesce(sum(amount) FILTER (stage = 'silver'), 0) AS silver_total,
       coalesce(sum(amount) FILTER (stage = 'fact'), 0) AS fact_total
FROM stages GROUP BY profile
