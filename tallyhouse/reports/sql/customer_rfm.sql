-- Last order, number of orders, dated sales and value segment per customer key.
SELECT customer_key, any_value(COLUMNS('^(customer_id|first_name|last_name)$')),
       max(order_date) AS last_order_date, count(DISTINCT order_number) AS frequency,
       sum(sales_amount) AS monetary,
       if(monetary >= 5000, 'High value', if(monetary >= 2000, 'Medium value', 'Low value'))
           AS value_segment
FROM wide_sales_b WHERE order_date IS NOT NULL
GROUP BY customer_key
