-- Every distinct customer record, cleaned and valid until the next dated one.
SELECT * EXCLUDE (cst_create_date) REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'Unknown')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'Unknown') AS cst_gndr),
    cst_create_date AS valid_from,
    lag(cst_create_date) OVER newest_first - 1 AS valid_to,
    row_number() OVER newest_first = 1 AS is_current
FROM (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL) AS raw
WINDOW newest_first AS (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST,
             raw.cst_key, raw.cst_firstname, raw.cst_lastname, raw.cst_marital_status, raw.cst_gndr
)
