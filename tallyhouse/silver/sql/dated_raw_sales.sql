-- Raw order lines with their three yyyymmdd numbers also read as dates.
SELECT * EXCLUDE (days), days[1] AS order_date, days[2] AS ship_date, days[3] AS due_date
FROM (
    SELECT *, [try_strptime(if(n BETWEEN 10000000 AND 99999999, n::VARCHAR, NULL), '%Y%m%d')::DATE
               FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days
    FROM crm_sales_details
)
