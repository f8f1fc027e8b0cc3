-- Shipping speed and lateness per order month.
SELECT year, month, count(*) AS line_count, count(ship_date) AS shipped_lines,
       count(*) FILTER (ship_date > due_date) AS late_lines,
       count(*) FILTER (isodow(ship_date) > 5) AS weekend_shipments,
       avg(ship_date - order_date) AS avg_days_to_ship
FROM wide_sales_b WHERE order_date IS NOT NULL
GROUP BY ALL
