-- Landed data records with their unquoted fields, which are null if the quoting is unsound.
SELECT *,
       if(regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
          [if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
           FOR field IN regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",]*),', 1)],
          NULL) AS fields
FROM feed_records WHERE record_no <> 1
