-- Profile A's sales at each level of the product hierarchy, with each node's share of its parent.
WITH nodes AS (
    SELECT (3 - bit_count(grouping(category, subcategory, product_number)))::INT AS depth,
           category, subcategory, product_number,
           sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT order_number) AS order_count
    FROM wide_sales_a
    GROUP BY ROLLUP (category, subcategory, product_number)
    HAVING count(*) > 0
)
SELECT node.*, node.total_sales / nullif(parent.total_sales, 0) AS share_of_parent
FROM nodes AS node
LEFT JOIN nodes AS parent
    ON parent.depth = node.depth - 1
   AND parent.category IS NOT DISTINCT FROM if(node.depth > 1, node.category, NULL)
   AND parent.subcategory IS NOT DISTINCT FROM if(node.depth > 2, node.subcategory, NULL)
