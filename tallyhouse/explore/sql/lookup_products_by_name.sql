-- The raw product versions with one name.
SELECT * FROM crm_prd_info WHERE prd_nm = 'Dorvex Sledges Teal, A'
