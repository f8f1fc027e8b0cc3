-- The raw CRM records with one first name.
SELECT * FROM crm_cust_info WHERE cst_firstname = 'Jon'
