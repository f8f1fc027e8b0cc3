-- The product numbers in the sales that find no product, with the first spelling that does.
WITH known AS (SELECT sls_prd_key FROM silver_products_a WHERE sls_prd_key <> ''),
fixes AS (
    SELECT key_value, row_count, upper(trim(key_value, ' ')) AS tidied,
           CASE WHEN tidied IN (FROM known) THEN 'tidy_spelling'
                WHEN tidied[7:] IN (FROM known) THEN 'without_category'
           END AS fix
    FROM orphan_keys WHERE link = 'sales_product'
)
SELECT key_value AS sls_prd_key, row_count,
       CASE fix WHEN 'tidy_spelling' THEN tidied WHEN 'without_category' THEN tidied[7:] END
           AS suggestion,
       fix
FROM fixes
