-- Declared type and width, nulls and longest value of each column of profile C's customers.
WITH declared (column_name, data_type, width) AS (
    VALUES ('customer_key', 'bigint', NULL), ('customer_id', 'bigint', NULL),
           ('customer_number', 'string', 50), ('first_name', 'string', NULL),
           ('last_name', 'string', NULL), ('country', 'string', NULL),
           ('marital_status', 'string', NULL), ('gender', 'string', NULL),
           ('birth_date', 'string', NULL), ('create_date', 'date', NULL)
),
filled AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM dim_customers_c)
    ON COLUMNS(*) INTO NAME column_name VALUE text
)
SELECT column_name, data_type, 'YES' AS is_nullable, width AS character_maximum_length,
       (SELECT count(*) FROM dim_customers_c) - count(text) AS null_count,
       max(length(text))::INT AS longest_value
FROM declared LEFT JOIN filled USING (column_name)
GROUP BY column_name, data_type, width
