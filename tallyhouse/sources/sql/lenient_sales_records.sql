-- The landed order lines that reach profile B's final types.
WITH plain AS (
    SELECT record_id, [trim(field, ' ') FOR field IN fields] AS f
    FROM split_records
    WHERE feed = 'crm_sales_details' AND len(fields) = 9
      AND len([n FOR n IN fields[3:] IF NOT regexp_full_match(n, ' *[+-]?\d+(\.\d+)? *')]) = 0
),
dated AS (
    SELECT *, [nullif(regexp_extract(n, '^\+?0*([1-9]\d{7})(\.0+)?$', 1), '') FOR n IN f[4:6]] AS d
    FROM plain
),
typed AS (
    SELECT f, d, record_id, f[1] AS sls_ord_num, f[2] AS sls_prd_key,
           try_cast(try_cast(f[3] AS DECIMAL(38, 0)) AS BIGINT) AS sls_cust_id,
           try_strptime(d[1], '%Y%m%d')::DATE AS order_date,
           try_strptime(d[2], '%Y%m%d')::DATE AS ship_date,
           try_strptime(d[3], '%Y%m%d')::DATE AS due_date,
           try_cast(try_cast(f[7] AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) AS sls_sales,
           try_cast(try_cast(f[8] AS DECIMAL(38, 0)) AS INT) AS sls_quantity,
           try_cast(try_cast(f[9] AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) AS sls_price
    FROM dated
)
SELECT * EXCLUDE (f, d) FROM typed
WHERE list_count([order_date, ship_date, due_date]) = list_count(d)
  AND list_count([sls_cust_id, sls_sales, sls_quantity, sls_price]) = list_count([f[3]] || f[7:9])
