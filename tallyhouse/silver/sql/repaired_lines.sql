-- The plausible raw order lines, with repaired measures beside the raw ones.
SELECT *,
       CASE sign(coalesce(amount, 0))
           WHEN -1 THEN -amount
           WHEN 0 THEN units * coalesce(price, 0)
           WHEN 1 THEN coalesce(units * price, amount)
       END AS new_sales,
       units::INT AS new_quantity,
       if(price IS NULL, amount // nullif(units, 0), nullif(price, 0))::INT AS new_price
FROM (
    SELECT *, sls_sales::BIGINT AS amount, abs(sls_quantity::BIGINT) AS units,
           abs(sls_price::BIGINT) AS price
    FROM dated_raw_sales
    WHERE list_count([sls_order_dt, sls_ship_dt, sls_due_dt]) < 3
       OR (sls_order_dt <= least(sls_ship_dt, sls_due_dt) AND units * price > 0)
)
