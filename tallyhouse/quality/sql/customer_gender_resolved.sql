-- Each customer's gender in both systems, the one to use, and whether they clash.
SELECT cst_id AS customer_id, cst_gndr AS crm_gender, gen AS erp_gender,
       if(cst_gndr = 'Unknown' AND gen IS NOT NULL, gen, cst_gndr) AS gender,
       list_has_all([cst_gndr, gen], ['Female', 'Male']) AS in_conflict
FROM silver_customers_a LEFT JOIN silver_demographics_a ON cid = cst_key
