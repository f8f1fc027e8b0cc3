-- The newest record of each customer id, cleaned. An undated record counts as the newest.
SELECT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'Unknown')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'Unknown') AS cst_gndr)
FROM (
    SELECT DISTINCT ON (cst_id) *
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
    ORDER BY cst_create_date DESC NULLS FIRST,
             cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
)
