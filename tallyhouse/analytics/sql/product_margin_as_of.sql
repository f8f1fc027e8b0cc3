-- Margins by month and category, with each line compared with every version of its product.
WITH lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales_a),
costed AS (
    SELECT DISTINCT ON (line) sls_order_dt, cat_id, sls_sales,
           sls_quantity::BIGINT * prd_cost AS cost
    FROM lines
    LEFT JOIN silver_products_a AS versions
        ON versions.sls_prd_key = lines.sls_prd_key
       AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, 'infinity')
    ORDER BY prd_start_dt DESC, prd_id, cat_id, prd_cost
)
SELECT date_trunc('month', sls_order_dt)::DATE AS month, cat_id AS category_id,
       count(*) AS line_count, sum(sls_sales)::BIGINT AS total_sales,
       sum(cost)::BIGINT AS total_cost, sum(sls_sales - cost)::BIGINT AS margin
FROM costed GROUP BY ALL
