-- Sales, units and mean price per subcategory.
SELECT category, subcategory, sum(sales_amount) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, avg(price) AS avg_unit_price
FROM wide_sales_b GROUP BY ALL
