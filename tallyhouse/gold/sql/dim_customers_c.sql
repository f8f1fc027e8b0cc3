-- Profile C's customer records with their ERP matches, numbered in the order of all columns.
WITH customers (customer_id, customer_number, first_name, last_name, country, marital_status,
                gender, birth_date, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           if(cst_gndr = 'Unknown' AND gen IS NOT NULL, gen, cst_gndr), bdate, cst_create_date
    FROM silver_customers_c
    LEFT JOIN silver_demographics_c ON silver_demographics_c.cid = cst_key
    LEFT JOIN silver_locations_c ON silver_locations_c.cid = cst_key
)
SELECT row_number() OVER (ORDER BY customers) AS customer_key, * FROM customers
