-- Profile A's customers with their ERP matches, numbered.
WITH customers (customer_id, customer_number, first_name, last_name, country, marital_status,
                gender, birth_date, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           cst_gndr, bdate, cst_create_date
    FROM silver_customers_a
    LEFT JOIN silver_demographics_a ON silver_demographics_a.cid = cst_key
    LEFT JOIN silver_locations_a ON silver_locations_a.cid = cst_key
)
SELECT row_number() OVER (ORDER BY customer_id, country, birth_date) AS customer_key, *
FROM customers
