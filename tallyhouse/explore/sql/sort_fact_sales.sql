-- Profile C's fact, numbered in the order of all its columns.
SELECT row_number() OVER (ORDER BY fact) AS sort_position, * FROM fact_sales_c AS fact
