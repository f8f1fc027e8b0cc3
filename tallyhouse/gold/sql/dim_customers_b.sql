-- Profile B's customer records with their ERP matches, numbered in the order of all columns.
WITH customers (customer_id, customer_code, first_name, last_name, country, marital_status,
                gender, birth_date, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           if(cst_gndr = 'Unknown' AND gen IS NOT NULL, gen, cst_gndr), bdate, cst_create_date
    FROM silver_customers_b
    LEFT JOIN silver_demographics_b USING (cust_key_std)
    LEFT JOIN silver_locations_b USING (cust_key_std)
)
SELECT row_number() OVER (ORDER BY customers) AS customer_key, * FROM customers
