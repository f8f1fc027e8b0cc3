-- Lifetime sales and value segment per customer.
SELECT customer_id, first_name, last_name, country, sum(sales_amount) AS total_sales,
       if(total_sales >= 10000, 'High Value', if(total_sales >= 5000, 'Medium Value', 'Low Value'))
           AS monetary_segment
FROM wide_sales_b
GROUP BY customer_id, first_name, last_name, country
