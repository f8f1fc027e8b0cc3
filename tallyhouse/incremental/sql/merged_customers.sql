-- The newest record of each customer among all deliveries, numbered in order of first arrival.
WITH records AS (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta),
keys AS (
    SELECT row_number() OVER (ORDER BY min(coalesce(delivery_date, '-infinity')), cst_id)
               AS customer_key, cst_id
    FROM records WHERE cst_id IS NOT NULL GROUP BY cst_id
),
newest AS (
    SELECT DISTINCT ON (cst_id) * EXCLUDE (delivery_date) FROM records
    ORDER BY cst_create_date DESC NULLS FIRST,
             cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
)
SELECT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'Unknown')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'Unknown') AS cst_gndr)
FROM keys JOIN newest USING (cst_id)
