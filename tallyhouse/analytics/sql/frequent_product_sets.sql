-- Frequent sets of products, grown by one product at a time.
WITH RECURSIVE items AS (
    SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS item
    FROM silver_sales_a WHERE basket IS NOT NULL AND item IS NOT NULL
),
total AS (SELECT count(DISTINCT basket) AS orders FROM items),
frequent (members, baskets) AS (
    SELECT [item], list(basket) FROM items
    GROUP BY item HAVING count(*) >= 5 AND count(*) * 1000 >= (FROM total)
    UNION ALL
    SELECT list_append(members, item), list(basket)
    FROM (SELECT members, unnest(baskets) AS basket FROM frequent) JOIN items USING (basket)
    WHERE item > members[-1]
    GROUP BY members, item HAVING count(*) >= 5 AND count(*) * 1000 >= (FROM total)
)
SELECT array_to_string(members, '|') AS products, len(members)::INT AS set_size,
       len(baskets) AS order_count, len(baskets) / (FROM total) AS support
FROM frequent WHERE len(members) > 1
