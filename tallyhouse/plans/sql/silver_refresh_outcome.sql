-- What silver holds after an all-or-nothing refresh from the valid landed records.
WITH before AS (
    SELECT table_name,
           CASE table_name
               WHEN 'crm_cust_info' THEN (SELECT count(*) FROM silver_customers_a)
               WHEN 'crm_sales_details' THEN (SELECT count(*) FROM silver_sales_a)
               ELSE row_count
           END AS rows_before
    FROM raw_row_counts
),
kept_lines AS (
    SELECT n FROM (
        SELECT [try_cast(field AS BIGINT) FOR field IN fields] AS n
        FROM valid_records WHERE feed = 'crm_sales_details')
    WHERE list_count(n[4:6]) < 3 OR (n[4] <= least(n[5], n[6]) AND n[8] <> 0 AND n[9] <> 0)
),
outcome AS (
    SELECT if(count(*) > 0, 'failed', 'loaded') AS status
    FROM (SELECT unnest(n[4:6]) AS day FROM kept_lines)
    WHERE day BETWEEN 10000000 AND 99999999 AND try_strptime(day::VARCHAR, '%Y%m%d') IS NULL
)
SELECT table_name, (FROM outcome) AS status, rows_before,
       CASE WHEN (FROM outcome) = 'failed' THEN rows_before
            WHEN table_name = 'crm_sales_details' THEN (SELECT count(*) FROM kept_lines)
            WHEN table_name = 'crm_cust_info' THEN (
                SELECT count(DISTINCT try_cast(fields[1] AS BIGINT))
                FROM valid_records WHERE feed = 'crm_cust_info')
            ELSE (SELECT count(*) FROM valid_records WHERE feed = table_name)
       END AS rows_after
FROM before
