-- The landed records that the typed load accepts, with their fields.
SELECT * FROM split_records ANTI JOIN invalid_csv_records USING (record_id)
