-- How many rows of each bronze table and of profile A's silver tables break each quality rule.
WITH keys (layer, table_name, key) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id::VARCHAR FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id::VARCHAR FROM silver_customers_a
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id::VARCHAR FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id::VARCHAR FROM silver_products_a
    UNION ALL SELECT 'bronze', 'erp_cust_az12', cid FROM erp_cust_az12
    UNION ALL SELECT 'silver', 'erp_cust_az12', cid FROM silver_demographics_a
    UNION ALL SELECT 'bronze', 'erp_loc_a101', cid FROM erp_loc_a101
    UNION ALL SELECT 'silver', 'erp_loc_a101', cid FROM silver_locations_a
    UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_px_cat_g1v2', id FROM erp_px_cat_g1v2
),
lines (layer, ordered, shipped, due, amount, units, price) AS (
    SELECT 'bronze', order_date, ship_date, due_date, sls_sales, sls_quantity, sls_price
    FROM dated_raw_sales
    UNION ALL
    SELECT 'silver', sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
    FROM silver_sales_a
),
verdicts (layer, table_name, rule, failed) AS (
    SELECT layer, table_name, 'bad_key',
           key IS NULL OR count(*) OVER (PARTITION BY layer, table_name, key) > 1
    FROM keys
    UNION ALL
    SELECT layer, 'crm_cust_info', 'padded_name',
           cst_firstname LIKE ' %' OR cst_firstname LIKE '% '
           OR cst_lastname LIKE ' %' OR cst_lastname LIKE '% '
    FROM (SELECT 'bronze' AS layer, * FROM crm_cust_info
          UNION ALL SELECT 'silver', * FROM silver_customers_a)
    UNION ALL
    SELECT layer, 'crm_prd_info', unnest(['bad_cost', 'end_before_start']),
           unnest([coalesce(prd_cost, -1) < 0, prd_end_dt < prd_start_dt])
    FROM (SELECT 'bronze' AS layer, * FROM crm_prd_info
          UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_products_a)
    UNION ALL
    SELECT layer, 'erp_cust_az12', 'future_birth', bdate > DATE '2025-03-02'
    FROM (SELECT 'bronze' AS layer, * FROM erp_cust_az12
          UNION ALL SELECT 'silver', * FROM silver_demographics_a)
    UNION ALL
    SELECT layer, 'crm_sales_details',
           unnest(['missing_date', 'date_order', 'bad_measure', 'amount_mismatch']),
           unnest([list_count([ordered, shipped, due]) < 3,
                   shipped < ordered OR due < ordered,
                   least(coalesce(amount, 0), coalesce(units, 0), coalesce(price, 0)) <= 0,
                   amount <> units::BIGINT * price])
    FROM lines
),
rules (table_name, names) AS (
    VALUES ('crm_cust_info', ['bad_key', 'padded_name']),
           ('crm_prd_info', ['bad_key', 'bad_cost', 'end_before_start']),
           ('crm_sales_details', ['missing_date', 'date_order', 'bad_measure', 'amount_mismatch']),
           ('erp_cust_az12', ['bad_key', 'future_birth']),
           ('erp_loc_a101', ['bad_key']),
           ('erp_px_cat_g1v2', ['bad_key'])
)
SELECT layer, table_name, rule,
       count(verdicts.rule) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM (SELECT unnest(['bronze', 'silver']) AS layer, *
      FROM (SELECT table_name, unnest(names) AS rule FROM rules))
LEFT JOIN verdicts USING (layer, table_name, rule)
GROUP BY ALL
