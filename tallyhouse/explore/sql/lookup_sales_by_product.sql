-- The raw order lines of one product number.
SELECT * FROM crm_sales_details WHERE sls_prd_key = 'TQ-0000RS-20'
