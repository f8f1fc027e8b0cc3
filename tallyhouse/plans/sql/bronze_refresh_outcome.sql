-- What bronze holds after an all-or-nothing refresh from the landed records.
WITH offers AS (
    SELECT table_name, row_count AS old_rows, count(record_id) AS offered_rows,
           count(reason) AS invalid_rows
    FROM raw_row_counts
    LEFT JOIN split_records ON feed = table_name
    LEFT JOIN invalid_csv_records USING (record_id)
    GROUP BY ALL
)
SELECT table_name, offered_rows, invalid_rows,
       if(sum(invalid_rows) OVER () > 0, 'failed', 'loaded') AS status,
       if(status = 'failed', old_rows, offered_rows) AS row_count
FROM offers
