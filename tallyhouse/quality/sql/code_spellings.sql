-- Each raw value of each coded column, with profile A's label for it.
WITH spellings (table_name, column_name, raw_value) AS (
    SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
),
code_lists (column_name, labels) AS (
    VALUES ('cst_marital_status', MAP {'M': 'Married', 'S': 'Single'}),
           ('cst_gndr', MAP {'F': 'Female', 'M': 'Male'}),
           ('prd_line', MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}),
           ('gen', MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}),
           ('cntry', MAP {'US': 'United States', 'USA': 'United States',
                          'UNITED STATES': 'United States', '': 'Unknown'})
)
SELECT table_name, column_name, raw_value,
       coalesce(labels[upper(trim(raw_value, ' '))],
                if(column_name = 'cntry',
                   if(trim(raw_value, ' ') = 'DE', 'Germany', raw_value), NULL),
                'Unknown') AS label,
       count(*) AS row_count
FROM spellings JOIN code_lists USING (column_name)
GROUP BY ALL
