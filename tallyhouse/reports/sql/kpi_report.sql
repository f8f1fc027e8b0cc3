-- Profile C's six headline figures.
SELECT unnest(['Total Sales', 'Total Quantity', 'Average Price', 'Total Orders',
               'Total Products', 'Total Customers']) AS measure_name,
       unnest([sum(sales_amount), sum(quantity), avg(price), count(DISTINCT order_number),
               (SELECT count(DISTINCT product_name) FROM dim_products_c),
               (SELECT count(*) FROM dim_customers_c)]::DOUBLE[]) AS measure_value
FROM fact_sales_c
