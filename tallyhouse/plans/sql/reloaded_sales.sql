-- The raw sales under the schema of a table of deliveries with wide amounts.
SELECT * REPLACE (sls_sales::BIGINT AS sls_sales), NULL::DATE AS delivery_date
FROM crm_sales_details
