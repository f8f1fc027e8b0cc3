-- Rows, nulls and a checksum for each column of profile A's star.
WITH cells (table_name, column_name, cell) AS (
    SELECT 'dim_customers', *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM dim_customers_a)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_products', *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM dim_products_a)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_sales', *
    FROM (SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM fact_sales_a)
    UNPIVOT (cell FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(cell.text) AS null_count,
       coalesce(sum(CASE cell.type
                        WHEN 'VARCHAR' THEN length(cell.text)
                        WHEN 'DATE' THEN try_cast(cell.text AS DATE) - DATE '1970-01-01'
                        ELSE try_cast(cell.text AS BIGINT)
                    END), 0)::DECIMAL(38, 0) AS control_total
FROM cells GROUP BY ALL
