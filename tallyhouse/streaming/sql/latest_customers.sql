-- Profile A's customers with the number of raw records of each.
SELECT * FROM silver_customers_a
JOIN (SELECT cst_id, count(*) AS records_seen FROM crm_cust_info GROUP BY ALL) USING (cst_id)
