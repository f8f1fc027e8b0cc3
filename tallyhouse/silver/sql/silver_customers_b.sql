-- Every CRM record, trimmed, with single-letter genders spelt out.
SELECT cst_id,
       trim(COLUMNS('cst_(key|firstname|lastname|marital_status)'), ' '),
       coalesce(MAP {'F': 'Female', 'M': 'Male', '': 'Unknown'}[upper(trim(cst_gndr, ' '))],
                cst_gndr, 'Unknown') AS cst_gndr,
       cst_create_date,
       trim(cst_key, ' ') AS cust_key_std
FROM crm_cust_info
