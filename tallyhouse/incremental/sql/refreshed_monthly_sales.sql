-- Monthly totals of the repaired order lines of all deliveries, worked out in one go.
WITH kept AS (
    SELECT *, sls_sales::BIGINT AS amount, abs(sls_quantity::BIGINT) AS units,
           abs(sls_price::BIGINT) AS price
    FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta)
    WHERE list_count([sls_order_dt, sls_ship_dt, sls_due_dt]) < 3
       OR (sls_order_dt <= least(sls_ship_dt, sls_due_dt) AND units * price > 0)
)
SELECT if(sls_order_dt BETWEEN 10000000 AND 99999999,
          try_strptime((sls_order_dt // 100)::VARCHAR, '%Y%m')::DATE, NULL) AS month,
       count(*) AS line_count,
       sum(CASE sign(coalesce(amount, 0))
               WHEN -1 THEN -amount
               WHEN 0 THEN units * coalesce(price, 0)
               WHEN 1 THEN coalesce(units * price, amount)
           END)::BIGINT AS total_sales,
       sum(units)::BIGINT AS total_quantity,
       avg(if(price IS NULL, amount // nullif(units, 0), nullif(price, 0))) AS avg_price,
       max(delivery_date) AS last_delivery
FROM kept GROUP BY ALL
