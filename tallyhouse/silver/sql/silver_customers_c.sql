-- The CRM records that have an id and still differ after cleaning.
SELECT DISTINCT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'Unknown')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
                 [upper(trim(cst_gndr, ' '))], 'Unknown') AS cst_gndr)
FROM crm_cust_info
WHERE cst_id IS NOT NULL
