-- Profile A's buying customers by month of first purchase and months since.
WITH dated AS (
    SELECT customer_id, sales_amount, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM fact_sales_a WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM dated GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, order_date)::INT AS age,
       count(DISTINCT customer_id) AS customers, sum(sales_amount)::BIGINT AS total_sales,
       customers / any_value(size) AS retention
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort, age
