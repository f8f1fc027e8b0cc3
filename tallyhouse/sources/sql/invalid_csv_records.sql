-- The landed records that the typed load refuses, with the first reason that applies.
WITH feeds (feed, names, types) AS (
    VALUES
    ('crm_cust_info',
     ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr',
      'cst_create_date'],
     ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
    ('crm_prd_info',
     ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt'],
     ['bigint', 'text', 'text', 'int', 'text', 'date', 'date']),
    ('crm_sales_details',
     ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
      'sls_sales', 'sls_quantity', 'sls_price'],
     ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('erp_cust_az12', ['cid', 'bdate', 'gen'], ['text', 'date', 'text']),
    ('erp_loc_a101', ['cid', 'cntry'], ['text', 'text']),
    ('erp_px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'], ['text', 'text', 'text', 'text'])
),
records AS (SELECT * FROM split_records LEFT JOIN feeds USING (feed)),
cells AS (
    SELECT record_id, generate_subscripts(names, 1) AS place, unnest(names) AS name,
           unnest(types) AS type, unnest(fields) AS text
    FROM records WHERE len(fields) = len(names)
),
first_bad_cells AS (
    SELECT DISTINCT ON (record_id) record_id, name, type
    FROM cells
    WHERE text IS NOT NULL AND NOT CASE type
        WHEN 'text' THEN length(text) <= 50
        WHEN 'date' THEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d *')
                     AND coalesce(year(try_cast(text AS DATE)), 0) > 0
        ELSE regexp_full_match(text, ' *[+-]?\d+ *')
         AND if(type = 'int', try_cast(text AS INT), try_cast(text AS BIGINT)) IS NOT NULL
    END
    ORDER BY place
)
SELECT record_id, file_name, record_no,
       CASE WHEN names IS NULL THEN 'unknown_feed'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN type = 'text' THEN 'too_long'
            WHEN type = 'date' THEN 'bad_date'
            WHEN type IS NOT NULL THEN 'bad_integer'
       END AS reason,
       name AS column_name
FROM records LEFT JOIN first_bad_cells USING (record_id)
WHERE reason IS NOT NULL
