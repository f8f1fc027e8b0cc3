-- The raw order lines that profile A drops, with the first reason that applies.
SELECT *, ['ship_before_order', 'due_before_order', 'no_quantity', 'no_price'][list_position(
              [sls_ship_dt < sls_order_dt, sls_due_dt < sls_order_dt,
               coalesce(sls_quantity, 0) = 0, coalesce(sls_price, 0) = 0], true)] AS reason
FROM crm_sales_details
WHERE list_count([sls_order_dt, sls_ship_dt, sls_due_dt]) = 3 AND reason IS NOT NULL
